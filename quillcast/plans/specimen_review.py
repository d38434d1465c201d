"""Jobs that check the specimens before a classifier is trained on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions.values import is_missing
from quillcast.models import forest
from quillcast.operators.drift import distance_from_rest
from quillcast.plans.specimens import MEASUREMENTS, specimens
from quillcast.session import run_dir


def batch_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each collection batch's measurements are from those of all other batches.

    A batch with a ``distance`` near 1 was measured differently, or holds other things; a classifier
    that was trained on the rest should not be trusted on it.
    """
    return distance_from_rest(specimens(spark, data_dir), "batch", MEASUREMENTS)


def with_medians(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with missing values of ``columns`` replaced by the column's median; 0 if it has no values."""
    known = {c: F.when(~is_missing(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    medians = df.agg(*[F.percentile_approx(v, 0.5).alias(c) for c, v in known.items()]).first()
    return df.withColumns({c: F.coalesce(v, F.lit(medians[c] or 0.0)) for c, v in known.items()})


def review_labels(df: DataFrame, key: str, features: list[str], groups: int = 5, trees: int = 100, depth: int = 5, seed: int = 42) -> DataFrame:
    """Classifies each row by a forest that never saw it, and compares the result with its ``label``.

    Rows are dealt into ``groups`` by a seeded hash of ``key``; each group is classified by a forest
    trained on the others. Missing features take the column's median. Returns ``key, label, predicted,
    p_label, suspect`` and the features as stored, in ``measured``. A table whose rows all fall into
    one group, an empty one included, has no forest and gives no rows.
    """
    spark = df.sparkSession
    stored = df.select(key, "label", F.struct(*features).alias("measured"), *features)
    dealt = with_medians(stored, features).withColumn("part", F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(groups)))
    path = run_dir(spark, "label-review")
    forest.assemble(dealt, features, "label", keep=[key, "measured", "part"]).write.parquet(path)
    rows = spark.read.parquet(path)
    parts = [r["part"] for r in rows.select("part").distinct().collect()]  # at most ``groups``
    scored = []
    for part in parts if len(parts) > 1 else []:
        model = forest.fit_forest(rows.where(F.col("part") != part), trees, depth, seed)
        scored.append(forest.predict(model, rows.where(F.col("part") == part), keep=[key, "measured"]))
    if not scored:
        unseen = rows.where("false").select(key, "measured", F.col("label").cast("int").alias("label"))
        scored = [unseen.select("*", F.lit(0).alias("prediction"), F.array(F.lit(0.0)).alias("probability"))]
    # A class that the other groups lack is never predicted.
    p_label = F.coalesce(F.get("probability", F.col("label")), F.lit(0.0))
    return reduce(DataFrame.unionByName, scored).select(
        key, "label", F.col("prediction").alias("predicted"), p_label.alias("p_label"),
        (F.col("prediction") != F.col("label")).alias("suspect"), "measured",
    )


def label_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens whose stored label is probably wrong, by forests that were not trained on them.

    The suspect ones are written with their measurements, for someone to look at.
    """
    out = run_dir(spark, "label_review_job")
    review_labels(specimens(spark, data_dir), "specimen_id", MEASUREMENTS).write.parquet(f"{out}/reviewed")
    reviewed = spark.read.parquet(f"{out}/reviewed")
    reviewed.where("suspect").select("specimen_id", "label", "predicted", "p_label", "measured.*").write.parquet(f"{out}/suspects")
    return reviewed.drop("measured")
