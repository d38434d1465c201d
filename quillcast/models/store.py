"""Saving and reloading model tables, so forecasts can run later without refitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_models(models: DataFrame, path: str) -> str:
    """Writes a model table (one row per series) as Parquet at ``path``, replacing it."""
    models.write.mode("overwrite").parquet(path)
    return path


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Reads a model table written by :func:`save_models`."""
    return spark.read.parquet(path)
