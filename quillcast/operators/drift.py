"""How far the values of one group of rows are from those of all other groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillcast.functions.values import is_missing
from quillcast.session import run_dir


def distance_from_rest(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Compares each group's values of each numeric column with those of all other groups.

    Returns ``group, measurement, n, missing, n_rest, distance``: values and missing values (null or
    NaN) of the group, values of the others, and the largest difference, over all numbers ``v``,
    between the shares of values up to ``v`` (the two-sample Kolmogorov-Smirnov distance). It is null
    where either side has no values.

    Equal values are counted first, then cut into ranges that are numbered within themselves, so no
    column is ever sorted in one task.
    """
    spark = df.sparkSession
    cells = [F.struct(F.lit(c).alias("measurement"), F.col(c).cast("double").alias("value")) for c in columns]
    long = df.select(F.col(group).alias("group"), F.inline(F.array(*cells)))
    long = long.withColumn("value", F.when(~is_missing(F.col("value")), F.col("value")))
    counted = long.groupBy("measurement", "value", "group").agg(F.count("*").alias("rows"))
    ranged = counted.repartitionByRange("measurement", "value").withColumn("range", F.spark_partition_id())
    # Stored, because ranges are cut anew, and elsewhere, whenever they are computed again.
    path = run_dir(spark, "value-ranges")
    ranged.write.parquet(path)
    counted = spark.read.schema(ranged.schema).parquet(path)

    present = F.when(F.col("value").isNotNull(), F.col("rows")).otherwise(0)
    totals = counted.groupBy("measurement", "group").agg(F.sum(present).alias("n"), F.sum(F.col("rows") - present).alias("missing"))
    n_all = F.sum("n").over(Window.partitionBy("measurement"))
    totals = totals.withColumn("n_rest", n_all - F.col("n"))

    values = counted.where("value is not null")
    sums = values.groupBy("measurement", "group", "range").agg(F.sum("rows").alias("rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    in_range = sums.groupBy("measurement", "range").agg(F.sum("rows").alias("rows"))

    def before(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
        return rows.select(*keys, "range", F.coalesce(F.sum("rows").over(earlier.partitionBy(*keys)), F.lit(0)).alias(name))

    within = Window.partitionBy("measurement", "range")
    same = F.sum("rows").over(within.partitionBy("measurement", "range", "value"))
    placed = values.select(
        "*",
        same.alias("same"),
        F.sum("rows").over(within.orderBy("value").rangeBetween(Window.unboundedPreceding, 0)).alias("all_to"),
        F.sum("rows").over(within.partitionBy("measurement", "range", "group").orderBy("value")).alias("own_to"),
    )
    placed = placed.join(before(in_range, ["measurement"], "all_before"), ["measurement", "range"])
    placed = placed.join(before(sums, ["measurement", "group"], "own_before"), ["measurement", "group", "range"])
    placed = placed.join(totals, ["measurement", "group"])

    # Between two of its own values a group's share stands still, so the gap is widest at one of them or just before.
    all_to, own_to = F.col("all_to") + F.col("all_before"), F.col("own_to") + F.col("own_before")
    at = F.abs(own_to / F.col("n") - (all_to - own_to) / F.col("n_rest"))
    all_under, own_under = all_to - F.col("same"), own_to - F.col("rows")
    under = F.abs(own_under / F.col("n") - (all_under - own_under) / F.col("n_rest"))
    widest = placed.where("n_rest > 0").groupBy("measurement", "group").agg(F.max(F.greatest(at, under)).alias("distance"))
    found = totals.join(widest, ["measurement", "group"], "left")
    return found.select(F.col("group").alias(group), "measurement", "n", "missing", "n_rest", "distance")
