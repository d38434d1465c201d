"""Session helpers: shared scratch locations and table paths."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder) from the session and
    raises when neither is set, so no job silently falls back to a machine-local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext.getCheckpointDir() or conf


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, under the shared checkpoint folder.

    ``quillcast.output.dir`` overrides the root. Each call gets a new folder, so reruns never
    overwrite or delete earlier output.
    """
    root = spark.conf.get("quillcast.output.dir", None) or checkpoint_dir(spark).rstrip("/")
    return f"{root}/quillcast/{name}/{uuid.uuid4().hex}"


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes ``quillcast`` importable by the Python workers of every executor.

    Jobs that run pandas functions on executors call this first. It zips the installed package
    once per Spark application and registers it with ``addPyFile``; executors then fetch the
    archive from the driver, as with ``--py-files``. A cluster that already installs the
    package on its executors loses nothing but one small upload. Unless already set, Python
    workers also get one BLAS thread each.
    """
    import os
    import tempfile
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    # Spark already runs one Python worker per core; one BLAS thread each avoids oversubscription.
    for var in ("OMP_NUM_THREADS", "OPENBLAS_NUM_THREADS", "MKL_NUM_THREADS"):
        spark.sparkContext.environment.setdefault(var, "1")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    package = os.path.join(root, "quillcast")
    archive = os.path.join(tempfile.mkdtemp(prefix="quillcast-pyfiles-"), "quillcast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)
