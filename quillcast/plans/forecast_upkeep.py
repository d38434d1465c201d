"""Jobs that keep forecasts good and current: the best model for each ticker, and refits where prices changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillcast.models import additive, arima
from quillcast.models.store import load_models, save_models
from quillcast.operators import cleaning, series
from quillcast.plans import prices, quotes
from quillcast.plans.sarima import WEEKLY
from quillcast.session import run_dir

#: Models to choose from; of equally good ones the first is taken.
MODELS = ("last_value", "additive", "sarima")


def _with_log(closes: DataFrame) -> DataFrame:
    return closes.select(*quotes.KEYS, "ds", F.ln("y").alias("y"))


def held_out_errors(predicted: DataFrame, days: DataFrame) -> DataFrame:
    """MAE and RMSE by ticker and model, and which model is ``best``: the lowest RMSE of its ticker.

    ``days`` are the held-out days with their closes ``y``. Every ticker gets a row for each of
    ``MODELS``, with null errors for a model without predictions.
    """
    models = F.explode(F.array(*map(F.lit, MODELS))).alias("model")
    error = F.col("yhat") - F.col("y")
    found = (
        days.select(*quotes.KEYS, "ds", "y", models)
        .join(predicted, [*quotes.KEYS, "ds", "model"], "left")
        .groupBy(*quotes.KEYS, "model")
        .agg(F.count("*").alias("n_test"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"))
    )
    order = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model"))
    place = F.row_number().over(Window.partitionBy(*quotes.KEYS).orderBy(F.asc_nulls_last("rmse"), order))
    return found.withColumn("best", place == 1)


def forecast_model_choice_job(spark: SparkSession, data_dir: str, train_frac: float = 0.9, steps: int = 10) -> DataFrame:
    """Errors of three models on each ticker's held-out last days, and the best model of each.

    An additive model, a seasonal ARIMA model of the log close and the last close repeated see the
    first ``train_frac`` of a ticker's days and forecast the others. The best one is then refitted
    to all days, and its forecast of the next ``steps`` days is written alongside. A ticker with a
    single day has no errors and is forecast by its last close.
    """
    keys, out = quotes.KEYS, run_dir(spark, "forecast_model_choice_job")
    closes = series.daily_values(quotes.quotes(spark, data_dir).select(*keys, "ds", "close"), keys, positive=True)
    series.number_test_steps(closes, keys, train_frac).write.parquet(f"{out}/days")
    days = spark.read.parquet(f"{out}/days")
    train, test = days.where("step is null").select(*keys, "ds", "y"), days.where("step is not null and n > 1")

    arima.auto_arima(_with_log(train), keys, m=WEEKLY).write.parquet(f"{out}/candidates")
    orders = arima.chosen_orders(spark.read.parquet(f"{out}/candidates"), keys)
    longest = test.agg(F.max("step")).first()[0]
    ahead = arima.forecast(arima.fit_sarima(_with_log(train), keys, orders=orders), keys, (longest or 0) + 1)
    last = train.groupBy(*keys).agg(F.max_by("y", "ds").alias("yhat"))
    # The k-th forecast is that of the k-th held-out day, though some calendar days are missing.
    by_step = ahead.select(*keys, (F.col("step") - 1).alias("step"), F.exp("forecast").alias("yhat"))
    by_model = {
        "last_value": test.join(last, keys),
        "additive": additive.predict(additive.fit_additive(train, keys), test.select(*keys, "ds"), keys),
        "sarima": test.join(by_step, [*keys, "step"]),
    }
    first, *others = (rows.select(*keys, "ds", F.lit(name).alias("model"), "yhat") for name, rows in by_model.items())
    for rows in others:
        first = first.unionByName(rows)
    held_out_errors(first, test).write.parquet(f"{out}/errors")
    errors = spark.read.parquet(f"{out}/errors")

    best = errors.where("best").select(*keys, "model")
    chosen = days.select(*keys, "ds", "y").join(best, keys, "left").na.fill(MODELS[0], ["model"])
    next_days(chosen, orders, steps).write.parquet(f"{out}/forecast")
    return errors


def next_days(closes: DataFrame, orders: DataFrame, steps: int) -> DataFrame:
    """Forecasts ``steps`` days after each ticker's last, by the model named in its rows' ``model``."""
    keys = quotes.KEYS
    own = {name: closes.where(F.col("model") == name).select(*keys, "ds", "y") for name in MODELS}
    frames = {name: series.future_frame(rows, keys, steps).where(~F.col("is_history")).select(*keys, "ds") for name, rows in own.items()}
    last = own["last_value"].groupBy(*keys).agg(F.max_by("y", "ds").alias("price"))
    linear = additive.predict(additive.fit_additive(own["additive"], keys), frames["additive"], keys)
    seasonal = arima.forecast(arima.fit_sarima(_with_log(own["sarima"]), keys, orders=orders), keys, steps)
    return (
        frames["last_value"].join(last, keys).select(*keys, "ds", F.lit("last_value").alias("model"), "price")
        .unionByName(linear.select(*keys, "ds", F.lit("additive").alias("model"), F.col("yhat").alias("price")))
        .unionByName(seasonal.select(*keys, "ds", F.lit("sarima").alias("model"), F.exp("forecast").alias("price")))
    )


def changed_history(bars: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each series' daily closes ``y``, and ``old_y``, what they were before the loads from ``as_of`` on.

    ``old_y`` is null for days that were not known then.
    """
    version = F.struct("loaded_at", "y")
    old = F.when(F.col("loaded_at") < F.lit(as_of).cast("timestamp_ntz"), version)
    rows = cleaning.valid_bar_rows(bars).repartition(*prices.KEYS, "ds").groupBy(*prices.KEYS, "ds")
    return rows.agg(F.max(version)["y"].alias("y"), F.max(old)["y"].alias("old_y"))


def forecast_refresh_job(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 12, 1), periods: int = 12, saved: str | None = None
) -> DataFrame:
    """Brings all price forecasts up to date and refits only the series whose history changed.

    One row per series tells how its history differs from the one before the loads from ``as_of``
    on, and the action taken: ``new`` and ``refit`` series get a new model, ``keep`` series use their
    saved one. ``saved`` names the models of an earlier run; without it they are fitted here to the
    earlier history. All models and the forecasts of the ``periods`` days after each series' last
    are written alongside; series too short for a model have null forecasts.
    """
    keys, out = prices.KEYS, run_dir(spark, "forecast_refresh_job")
    changed_history(prices.price_bars(spark, data_dir), as_of).write.parquet(f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    changed = F.col("old_y").isNull() | (F.col("old_y") != F.col("y"))
    counts = history.groupBy(*keys).agg(
        F.count("old_y").alias("old_days"), F.count("*").alias("new_days"), F.count_if(changed).alias("changed_days"), F.max("ds").alias("last_ds")
    )
    action = F.when(F.col("old_days") == 0, "new").when(F.col("changed_days") > 0, "refit").otherwise("keep")
    counts.withColumn("action", action).write.parquet(f"{out}/actions")
    actions = spark.read.parquet(f"{out}/actions")

    if saved is None:
        old = history.where("old_y is not null").select(*keys, "ds", F.col("old_y").alias("y"))
        saved = save_models(additive.fit_additive(old, keys), f"{out}/models_before")
    kept = load_models(spark, saved).join(actions.where("action = 'keep'").select(*keys), keys, "left_semi")
    stale = history.select(*keys, "ds", "y").join(kept.select(*keys), keys, "left_anti")
    models = load_models(spark, save_models(kept.unionByName(additive.fit_additive(stale, keys)), f"{out}/models"))

    ahead = series.future_frame(history, keys, periods).where(~F.col("is_history")).select(*keys, "ds")
    found = additive.forecast(models, ahead, keys).select(*keys, "ds", "yhat", "yhat_lower", "yhat_upper")
    ahead.join(found, [*keys, "ds"], "left").write.parquet(f"{out}/forecast")
    return actions
