"""Jobs over stored tables: each function takes a session and a data folder and returns a DataFrame.

Side tables a job must keep (quarantines, reports, fitted models) are written to a fresh folder
under the session's shared checkpoint folder (see :func:`quillcast.session.run_dir`).
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, over views named like the tables."""
    return resources.files("quillcast.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("quillcast.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
