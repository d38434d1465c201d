"""Random forests of deep or unlimited trees.

MLlib gathers split statistics of every open node from every partition. That suits the few large
nodes near a root, but deep trees have millions of nodes with a handful of rows each. So MLlib
grows trees only until a leaf's rows fit one task. Each leaf then grows on by itself, as a
**branch**, on a bootstrap sample of its rows.

Branches are a table, one row for each tree and leaf, and never pass through the driver. Splits
are those of MLlib: the best Gini gain among quantile bins of a random few features for each node.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillcast.models import forest
from quillcast.session import ship_package

#: Bins of a feature, as in MLlib, and rows of a leaf that is left to one task, on average.
BINS, ROWS_A_TASK = 32, 16_384

BRANCHES = "tree int, leaf int, feature array<int>, cut array<int>, left array<int>, share array<float>"


@dataclass
class DeepForest:
    """``cuts`` are the inner edges of each feature's bins; ``branches`` continue the leaves of ``top``."""

    top: RandomForestClassificationModel
    cuts: list[list[float]]
    branches: DataFrame


def grow(bins: np.ndarray, label: np.ndarray, classes: int, levels: float, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """A tree of at most ``levels`` levels below its root on a bootstrap sample of the rows.

    All nodes of a level are split together. Nodes are numbered by level from the root, 0. Rows whose
    bin of ``feature`` is at most ``cut`` go to the node ``left``, others to the next one; ``feature`` is
    -1 at a leaf. ``share`` holds the share of each class for one node after the other.
    """
    weight = rng.poisson(1.0, len(label)).astype(float)
    if not weight.any():
        weight[:] = 1.0
    bins, label, weight = bins[weight > 0], label[weight > 0], weight[weight > 0]
    tried = math.ceil(math.sqrt(bins.shape[1]))
    node, count, known, level = np.zeros(len(label), dtype=int), 1, 1, 0
    parts: dict[str, list[np.ndarray]] = {"feature": [], "cut": [], "left": [], "share": []}
    while count:
        total = np.bincount(node * classes + label, weight, count * classes).reshape(count, classes)
        size = total.sum(axis=1)
        feature, cut, left = np.full((3, count), -1)
        mixed = np.flatnonzero(total.max(axis=1) < size) if level < levels else np.zeros(0, dtype=int)
        place = np.full(count, -1)
        place[mixed] = np.arange(len(mixed))
        rows = np.flatnonzero(place[node] >= 0)
        bins, label, weight, node = bins[rows], label[rows], weight[rows], node[rows]
        at, among = place[node], total[mixed]
        best = (among ** 2).sum(axis=1) / size[mixed] * (1 + 1e-12)
        choice = rng.random((len(mixed), bins.shape[1])).argsort(axis=1)[:, :tried]
        for column in choice.T:
            value = bins[np.arange(len(at)), column[at]]
            table = np.bincount((at * BINS + value) * classes + label, weight, len(mixed) * BINS * classes)
            low = table.reshape(len(mixed), BINS, classes).cumsum(axis=1)[:, :-1]
            high = among[:, None] - low
            score = sum((side ** 2).sum(axis=2) / np.maximum(side.sum(axis=2), 1.0) for side in (low, high))
            found = score.argmax(axis=1)
            score = score[np.arange(len(mixed)), found]
            better = score > best
            best[better] = score[better]
            feature[mixed[better]], cut[mixed[better]] = column[better], found[better]
        split = np.flatnonzero(feature >= 0)
        left[split] = known + 2 * np.arange(len(split))
        for name, values in (("feature", feature), ("cut", cut), ("left", left), ("share", (total / size[:, None]).ravel())):
            parts[name].append(values)
        rows = np.flatnonzero(feature[node] >= 0)
        bins, label, weight, node = bins[rows], label[rows], weight[rows], node[rows]
        node = left[node] - known + (bins[np.arange(len(node)), feature[node]] > cut[node])
        count, known, level = 2 * len(split), known + 2 * len(split), level + 1
    return {name: np.concatenate(values) for name, values in parts.items()}


def follow(bins: np.ndarray, feature: np.ndarray, cut: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The leaf of a tree from :func:`grow` that each row ends in."""
    node = np.zeros(len(bins), dtype=int)
    rows = np.flatnonzero(feature[node] >= 0)
    while len(rows):
        at = node[rows]
        node[rows] = left[at] + (bins[rows, feature[at]] > cut[at])
        rows = rows[feature[node[rows]] >= 0]
    return node


def _matrix(bins: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bins), dtype="uint8").reshape(len(bins), -1)


def _by_leaf(top: RandomForestClassificationModel, cuts: list[list[float]], rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep..., bins, tree, leaf``: each row once for every tree, with a byte for each feature."""

    @F.pandas_udf("binary")
    def binned(features: pd.Series) -> pd.Series:
        values = np.stack(features.to_list())
        found = np.column_stack([np.searchsorted(c, values[:, i]) for i, c in enumerate(cuts)]).astype("uint8")
        return pd.Series([row.tobytes() for row in found])

    placed = top.transform(rows).select(*keep, binned(vector_to_array("features")).alias("bins"), vector_to_array("leaves").alias("leaves"))
    exploded = placed.select(*keep, "bins", F.posexplode("leaves").alias("tree", "leaf"))
    return exploded.withColumn("leaf", F.col("leaf").cast("int"))


def fit(train: DataFrame, path: str, trees: int = 100, depth: int | None = None, seed: int = 42) -> DeepForest:
    """A forest on ``features`` and ``label``, saved in the new folder ``path``.

    ``depth`` limits the levels of a tree; ``None`` sets no limit.
    """
    spark = train.sparkSession
    ship_package(spark)
    levels = math.inf if depth is None else depth
    top_levels = min(levels, max(0, math.ceil(math.log2(max(train.count(), 1) / ROWS_A_TASK))))
    top = forest.fit_forest(train, trees, top_levels, seed).setLeafCol("leaves")
    values = vector_to_array("features")
    shares = [i / BINS for i in range(1, BINS)]
    found = train.agg(*[F.percentile_approx(values[i], shares).alias(str(i)) for i in range(top.numFeatures)]).first()
    cuts = [sorted(set(c)) for c in found]
    classes = top.numClasses

    def branch(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        bins, label = _matrix(pdf["bins"]), pdf["label"].to_numpy(dtype=int)
        # In a fixed order, equal rows get equal trees wherever they were stored.
        order = np.lexsort((label, *bins.T))
        tree = grow(bins[order], label[order], classes, levels - top_levels, np.random.default_rng([seed, *map(int, key)]))
        return pd.DataFrame([{"tree": key[0], "leaf": key[1], **tree}])

    leaves = _by_leaf(top, cuts, train, ["label"])
    save(DeepForest(top, cuts, leaves.groupBy("tree", "leaf").applyInPandas(branch, BRANCHES)), path)
    return load(spark, path)


def save(model: DeepForest, path: str) -> str:
    """Writes the forest to the new folder ``path``."""
    forest.save_forest(model.top, f"{path}/top")
    edges = model.branches.sparkSession.createDataFrame(list(enumerate(model.cuts)), "feature int, cuts array<double>")
    edges.write.parquet(f"{path}/cuts")
    model.branches.write.parquet(f"{path}/branches")
    return path


def load(spark: SparkSession, path: str) -> DeepForest:
    """The forest that :func:`save` wrote to ``path``."""
    cuts = [r["cuts"] for r in spark.read.parquet(f"{path}/cuts").orderBy("feature").collect()]  # one row for each feature
    return DeepForest(forest.load_forest(f"{path}/top"), cuts, spark.read.parquet(f"{path}/branches"))


def predict(model: DeepForest, rows: DataFrame, key: str) -> DataFrame:
    """``key, prediction``: the class with the largest mean share over all trees, of equal ones the smallest.

    ``key`` names a column of ``rows`` that tells them apart.
    """
    ship_package(rows.sparkSession)
    classes = model.top.numClasses
    names = [f"class_{c}" for c in range(classes)]

    def vote(pdf: pd.DataFrame, branches: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or branches.empty:
            return pd.DataFrame(columns=[key, *names])
        tree = branches.iloc[0]
        ends = follow(_matrix(pdf["bins"]), tree["feature"], tree["cut"], tree["left"])
        # Whole numbers add up to the same sum in any order.
        shares = np.rint(np.asarray(tree["share"], dtype=float).reshape(-1, classes)[ends] * 1e9).astype("int64")
        return pd.DataFrame(shares, columns=names).assign(**{key: pdf[key].to_numpy()})

    leaves = _by_leaf(model.top, model.cuts, rows, [key]).groupBy("tree", "leaf")
    votes = leaves.cogroup(model.branches.groupBy("tree", "leaf")).applyInPandas(
        vote, f"`{key}` {rows.schema[key].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names))
    total = F.array(*[F.sum(n) for n in names])
    return votes.groupBy(key).agg((F.array_position(total, F.array_max(total)) - 1).cast("int").alias("prediction"))
