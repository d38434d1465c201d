"""Intermediate tables, kept in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quillcast.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh shared folder and reads it back.

    What follows reads the written rows, so it neither computes them twice nor depends on the
    executors that made them. Parquet keeps later reads down to the columns they use.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
