"""Model choice by ticker and refits of changed price series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quillcast.plans import forecast_upkeep


@pytest.fixture
def side_tables(spark, tmp_path):
    """Reads a table that a job wrote beside its result."""
    spark.conf.set("quillcast.output.dir", str(tmp_path / "out"))
    yield lambda job, name: spark.read.parquet(*map(str, (tmp_path / "out" / "quillcast" / job).glob(f"*/{name}")))
    spark.conf.unset("quillcast.output.dir")


@pytest.mark.parametrize(("as_of", "action"), [(dt.datetime(2100, 1, 1), "keep"), (dt.datetime(1990, 1, 1), "new")])
def test_refresh_before_and_after_all_loads(spark, odd, side_tables, as_of, action):
    found = forecast_upkeep.forecast_refresh_job(spark, odd, as_of)
    assert {r.action for r in found.select("action").distinct().collect()} == {action}
    job = "forecast_refresh_job"
    assert side_tables(job, "forecast").count() == 12 * found.count()
    models, before = side_tables(job, "models"), side_tables(job, "models_before")
    assert models.count() == found.count()
    assert before.count() == (found.count() if action == "keep" else 0)


def test_refresh_reuses_saved_models(spark, odd, side_tables):
    job = "forecast_refresh_job"
    forecast_upkeep.forecast_refresh_job(spark, odd, dt.datetime(2100, 1, 1))
    saved = side_tables(job, "models").inputFiles()[0].rsplit("/", 1)[0]
    # Marked models, to tell them from newly fitted ones.
    marked = f"{saved}_marked"
    spark.read.parquet(saved).withColumn("sigma", F.lit(123.0)).write.parquet(marked)
    spark.conf.set("quillcast.output.dir", f"{marked}_run")
    found = forecast_upkeep.forecast_refresh_job(spark, odd, saved=marked)
    kept = found.where("action = 'keep'").count()
    folder = found.inputFiles()[0].split("/actions/")[0]
    assert 0 < kept < found.count()
    assert spark.read.parquet(f"{folder}/models").where("sigma = 123.0").count() == kept
