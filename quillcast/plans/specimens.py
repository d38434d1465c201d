"""Jobs over the labelled tables: measurement rows (``specimens``) and images (``glyphs``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.functions.values import flatten_and_scale as flatten_expr
from quillcast.functions.values import is_square_image
from quillcast.models import deep_forest, forest, network
from quillcast.operators import metrics, profile, sampling
from quillcast.session import run_dir
from quillcast.sources.tables import read_table

MEASUREMENTS = [
    "length_mm", "width_mm", "depth_mm", "mass_g", "density", "hue", "gloss",
    "acidity", "ash_pct", "moisture_pct", "fiber_pct", "color_index", "ring_count",
]


def specimens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "specimens")


def head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` specimens by id."""
    return profile.head(specimens(spark, data_dir), n, "specimen_id")


def leading_columns(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """The first ``k`` columns of the specimens."""
    return profile.leading_columns(specimens(spark, data_dir), k)


def pair_columns(df: DataFrame, k: int = 6) -> list[str]:
    """The numeric measurement columns among the first ``k`` columns."""
    lead = df.columns[:k]
    return [c for c in lead if c in MEASUREMENTS]


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-plot points of the measurements among the first six columns."""
    df = specimens(spark, data_dir)
    return profile.pair_grid(df, "specimen_id", pair_columns(df), "label")


def sample_exact(spark: SparkSession, data_dir: str, n: int = 150, seed: int = 1) -> DataFrame:
    """Exactly ``n`` specimens drawn without replacement, repeatably for the seed."""
    return sampling.sample_exact(specimens(spark, data_dir), n, seed, "specimen_id")


def inject_missing(spark: SparkSession, data_dir: str, column: str = "length_mm", frac: float = 0.06, seed: int = 7) -> DataFrame:
    """Blanks ``length_mm`` in exactly 6% of the specimens, chosen by seed."""
    return sampling.inject_missing(specimens(spark, data_dir), column, frac, seed, "specimen_id")


def stratified_split(spark: SparkSession, data_dir: str, test_frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded 80/20 split of the specimens that keeps each class's share."""
    df = specimens(spark, data_dir).select("specimen_id", "label")
    return sampling.stratified_split(df, "label", "specimen_id", test_frac, seed).select("specimen_id", "label", "part")


def scan_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Specimens as ``id, features, label, class_name``."""
    return profile.scan_labeled(specimens(spark, data_dir), "specimen_id", MEASUREMENTS, "label", "class_name")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement scaled to zero mean and unit population deviation."""
    return profile.standard_scale(specimens(spark, data_dir), MEASUREMENTS, keep=["specimen_id", "label"])


def profile_table_job(spark: SparkSession, data_dir: str, n: int = 10, sample_n: int = 150, seed: int = 1) -> DataFrame:
    """Column profile of the specimens, with the head, a seeded sample and pair points written."""
    df = specimens(spark, data_dir)
    out = run_dir(spark, "profile_table_job")
    profile.head(df, n, "specimen_id").write.mode("overwrite").parquet(f"{out}/head")
    sampling.sample_exact(df, sample_n, seed, "specimen_id").write.mode("overwrite").parquet(f"{out}/sample")
    profile.pair_grid(df, "specimen_id", pair_columns(df), "label").write.mode("overwrite").parquet(f"{out}/pairs")
    return profile.column_profile(df)


def glyphs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "glyphs")


def class_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct glyph labels."""
    return metrics.class_count(glyphs(spark, data_dir), "label")


def flattened_glyphs(g: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejected)``: 8 x 8 images as 64 scaled floats, and the others with a reason."""
    ok = is_square_image(F.col("image"))
    kept = g.where(ok).select("glyph_id", flatten_expr(F.col("image")).alias("features"), "label")
    reason = F.when(F.col("image").isNull(), F.lit("null image")).otherwise(F.lit("malformed image"))
    rejected = g.where(~ok).select("glyph_id", "label", reason.alias("reason"))
    return kept, rejected


def flatten_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Glyph images as 64 single-precision features; left-out images are written with a reason."""
    kept, rejected = flattened_glyphs(glyphs(spark, data_dir))
    rejected.write.mode("overwrite").parquet(f"{run_dir(spark, 'flatten_and_scale')}/rejected")
    return kept


def _split_features(spark: SparkSession, data_dir: str, test_frac: float = 0.2, seed: int = 42) -> DataFrame:
    """Complete specimens as ``specimen_id, class_name, features, label, part`` (stratified 80/20)."""
    df = forest.complete_rows(specimens(spark, data_dir), MEASUREMENTS)
    split = sampling.stratified_split(df, "label", "specimen_id", test_frac, seed)
    return forest.assemble(split, MEASUREMENTS, "label", keep=["specimen_id", "class_name", "part"])


def forest_fit(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 5, seed: int = 42) -> DataFrame:
    """Trains a forest on every complete specimen, saves it, and returns the training summary."""
    rows = forest.assemble(specimens(spark, data_dir), MEASUREMENTS, "label")
    model = forest.fit_forest(rows, trees, depth, seed)
    forest.save_forest(model, f"{run_dir(spark, 'forest_fit')}/forest")
    summary = rows.agg(F.count(F.lit(1)).alias("n_train"), F.count_distinct("label").cast("int").alias("classes"))
    return summary.select(
        "n_train", F.lit(len(MEASUREMENTS)).alias("n_features"), F.lit(trees).alias("trees"),
        F.lit(depth).alias("depth"), "classes",
    )


def _train_and_score(spark: SparkSession, data_dir: str, name: str, trees: int, depth: int, seed: int,
                     balanced: bool = False) -> DataFrame:
    """Fits on the train part, saves and reloads the forest, and scores the test part.

    The test ids with their true and predicted class are written alongside, so the metrics
    can be recomputed later.
    """
    out = run_dir(spark, name)
    rows = _split_features(spark, data_dir, seed=seed)
    rows.write.parquet(f"{out}/split")
    rows = spark.read.parquet(f"{out}/split")
    train = rows.where(F.col("part") == "train")
    weight = None
    if balanced:
        train = train.join(F.broadcast(forest.class_weights(train, "label")), ["label"], "inner")
        weight = "weight"
    path = forest.save_forest(forest.fit_forest(train, trees, depth, seed, weight), f"{out}/forest")
    scored = forest.predict(forest.load_forest(path), rows.where(F.col("part") == "test"), keep=["specimen_id", "class_name"])
    scored.select("specimen_id", "label", "prediction", "class_name", "probability").write.parquet(f"{out}/test_predictions")
    return spark.read.parquet(f"{out}/test_predictions")


def forest_predict(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 5, seed: int = 42) -> DataFrame:
    """Predicted class of every test specimen from a forest trained on the train part."""
    return _train_and_score(spark, data_dir, "forest_predict", trees, depth, seed).select("specimen_id", "label", "prediction")


def forest_classification_job(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 5, seed: int = 42) -> DataFrame:
    """Per-class precision, recall, F1 and support of a forest on the stratified test part."""
    scored = _train_and_score(spark, data_dir, "forest_classification_job", trees, depth, seed)
    names = specimens(spark, data_dir).select("label", "class_name")
    return metrics.classification_report(scored, names).withColumnRenamed("row_name", "class_name")


def balanced_forest(spark: SparkSession, data_dir: str, trees: int = 200, depth: int = 8, seed: int = 42) -> DataFrame:
    """Per-class and macro recall of a class-weighted forest, so rare classes count as much as common ones."""
    scored = _train_and_score(spark, data_dir, "balanced_forest", trees, depth, seed, balanced=True)
    names = specimens(spark, data_dir).select("label", "class_name")
    report = metrics.classification_report(scored, names).withColumnRenamed("row_name", "class_name")
    return report.where(F.col("class_name") != "weighted avg").select("class_name", "recall", "support")


#: Trees of more levels than this are finished leaf by leaf.
SHALLOW = 8


def forest_tuning_job(spark: SparkSession, data_dir: str, trees: int = 100, seed: int = 42) -> DataFrame:
    """Accuracy of forests of depth 5, 20 and without a limit, and the one that does best on unseen rows.

    Complete specimens are split by class into 80% training, 10% development and 10% test rows. The
    forest with the highest development accuracy is ``chosen``, of equal ones the shallowest, and
    saved for later predictions: as a plain forest, or as a deep one if its depth is not 5.
    """
    out = run_dir(spark, "forest_tuning_job")
    df = forest.complete_rows(specimens(spark, data_dir), MEASUREMENTS)
    n = df.count()
    n_test, n_rest = n - 9 * n // 10, n - 8 * n // 10
    split = sampling.stratified_split(df, "label", "specimen_id", seed=seed, test_rows=n_rest)
    rest = sampling.stratified_split(split.where("part = 'test'").drop("part"), "label", "specimen_id", seed=seed, test_rows=n_test)
    rest = rest.withColumn("part", F.when(F.col("part") == "train", "dev").otherwise("test"))
    parts = split.where("part = 'train'").unionByName(rest)
    forest.assemble(parts, MEASUREMENTS, "label", keep=["specimen_id", "part"]).write.parquet(f"{out}/split")
    rows = spark.read.parquet(f"{out}/split")
    train = rows.where("part = 'train'")

    results, best = [], None
    for depth, levels in (("5", 5), ("20", 20), ("none", None)):
        if levels is not None and levels <= SHALLOW:
            model = forest.fit_forest(train, trees, levels, seed)
            scored = forest.predict(model, rows, keep=["part"])
        else:
            model = deep_forest.fit(train, f"{out}/forest_{depth}", trees, levels, seed)
            scored = rows.join(deep_forest.predict(model, rows, "specimen_id"), "specimen_id")
        right = {r["part"]: r["share"] for r in scored.groupBy("part").agg(F.avg((F.col("label") == F.col("prediction")).cast("int")).alias("share")).collect()}
        results.append((depth, n - n_rest, n_rest - n_test, n_test, *map(right.get, ("train", "dev", "test"))))
        if best is None or (right.get("dev") or 0.0) > best[0]:
            best = right.get("dev") or 0.0, depth, model
    save = deep_forest.save if isinstance(best[2], deep_forest.DeepForest) else forest.save_forest
    save(best[2], f"{out}/forest")
    columns = "depth string, n_train bigint, n_dev bigint, n_test bigint, train_accuracy double, dev_accuracy double, test_accuracy double"
    return spark.createDataFrame(results, columns).withColumn("chosen", F.col("depth") == best[1])


def glyph_split(spark: SparkSession, data_dir: str, name: str, test_frac: float = 0.2, seed: int = 42,
                validation_frac: float = 0.1) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """``(train, validation, test, classes)`` of the flattened 8 x 8 glyphs, written once and read back.

    ``label`` is a class' place among the distinct labels in order, from 0; those are written alongside.
    Test rows are a class-stratified ``test_frac`` share; validation rows are the last
    ``validation_frac`` of the remaining rows by ``glyph_id``.
    """
    out = run_dir(spark, name)
    kept, rejected = flattened_glyphs(glyphs(spark, data_dir))
    rejected.write.parquet(f"{out}/rejected")
    labels = sorted(r["label"] for r in kept.select("label").distinct().collect())  # one for each output of the network
    spark.createDataFrame(list(enumerate(labels)), "class int, label int").write.parquet(f"{out}/classes")
    split = sampling.stratified_split(kept, "label", "glyph_id", test_frac, seed)
    train = split.where(F.col("part") == "train").select("glyph_id")
    last = sampling.nth_smallest(train, "glyph_id", math.ceil(train.count() * (1.0 - validation_frac)))
    late = (F.col("part") == "train") & (F.col("glyph_id") > F.lit(last))
    place = F.array_position(F.array(*map(F.lit, labels)).cast("array<int>"), F.col("label").cast("int")).cast("int") - 1
    rows = split.select("glyph_id", "features", place.alias("label"), F.when(late, "validation").otherwise(F.col("part")).alias("part"))
    rows.write.partitionBy("part").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")

    def pick(part: str) -> DataFrame:
        return stored.where(F.col("part") == part).select(F.col("glyph_id").alias("id"), "features", "label")

    return pick("train"), pick("validation"), pick("test"), len(labels)


def _train_network(spark: SparkSession, data_dir: str, name: str, epochs: int, batch: int, seed: int = 42):
    train, validation, test, classes = glyph_split(spark, data_dir, name, seed=seed)
    shape = network.Shape(classes=classes)
    weights, history = network.train(train, shape, epochs=epochs, batch=batch, seed=seed, validation=validation)
    path = network.save_weights(spark, weights, shape, f"{run_dir(spark, name)}/weights")
    return train, validation, test, shape, path, history


def mlp_fit(spark: SparkSession, data_dir: str, epochs: int = 12, batch: int = 32) -> DataFrame:
    """Trains the glyph network, saves its weights, and returns the training summary."""
    if not 5 <= epochs <= 50 or batch not in (16, 32, 64):
        raise ValueError("epochs must be 5 to 50 and batch 16, 32 or 64")
    train, validation, _, shape, _, _ = _train_network(spark, data_dir, "mlp_fit", epochs, batch)
    return spark.createDataFrame(
        [(train.count(), validation.count(), epochs, shape.classes, shape.parameters)],
        "n_train bigint, n_validation bigint, epochs int, classes int, parameters bigint",
    )


def mlp_evaluate(spark: SparkSession, data_dir: str, epochs: int = 12, batch: int = 32) -> DataFrame:
    """Test loss and accuracy of the glyph network, reloaded from its saved weights."""
    _, _, test, _, path, _ = _train_network(spark, data_dir, "mlp_evaluate", epochs, batch)
    weights, shape = network.load_weights(spark, path)
    score = network.evaluate(test, weights, shape)
    return spark.createDataFrame([(score["n"], score["loss"], score["accuracy"])], "n_test bigint, loss double, accuracy double")


HISTORY_SCHEMA = "epoch int, loss double, accuracy double, val_loss double, val_accuracy double"


def mlp_history(spark: SparkSession, data_dir: str, epochs: int = 12, batch: int = 32) -> DataFrame:
    """Training and validation loss and accuracy after each epoch."""
    *_, history = _train_network(spark, data_dir, "mlp_history", epochs, batch)
    return spark.createDataFrame(
        [(h["epoch"], h["loss"], h["accuracy"], h.get("val_loss"), h.get("val_accuracy")) for h in history], HISTORY_SCHEMA
    )


def digits_network_job(spark: SparkSession, data_dir: str, epochs: int = 12, batch: int = 32) -> DataFrame:
    """Flatten, split, train for 12 epochs; per-epoch history rows then one ``test`` row.

    Rejected images, the split and the weights are written alongside.
    """
    _, _, test, _, path, history = _train_network(spark, data_dir, "digits_network_job", epochs, batch)
    weights, shape = network.load_weights(spark, path)
    score = network.evaluate(test, weights, shape)
    rows = [("epoch", h["epoch"], h["loss"], h["accuracy"], h.get("val_loss"), h.get("val_accuracy")) for h in history]
    rows.append(("test", None, score["loss"], score["accuracy"], None, None))
    return spark.createDataFrame(rows, "stage string, " + HISTORY_SCHEMA)
