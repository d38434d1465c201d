"""A dense image classifier (128 and 64 ReLU units, dropout, softmax) trained data-parallel on Spark.

Each epoch the training rows are reshuffled into shards by a hash of their id and the epoch,
so reruns and task retries see the same order. Every shard runs one epoch of mini-batch Adam
from the broadcast weights inside ``mapInPandas``, streaming its Arrow batches in order (a
batch that straddles two Arrow batches is completed from the next one), and returns its
weights, Adam moments, row count and training sums. The row-weighted mean of the shards is a
JVM tree aggregation (``Summarizer.mean``), so one averaged vector reaches the driver per
epoch whatever the shard count. With one shard this is plain sequential mini-batch training.

Evaluation broadcasts the weights and sums clipped log loss and hits per partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from quillcast.session import ship_package

# Adam step size and moment decays, and the probability floor of the reported log loss.
LEARNING_RATE = 0.001
# Training rows of one part. Parts are trained side by side, so this bounds a task however large the
# table is, and leaves each part enough batches to learn from between two averages.
PART_ROWS = 4096
BETA1, BETA2, ADAM_EPS = 0.9, 0.999, 1e-7
PROB_FLOOR = 1e-7


@dataclass(frozen=True)
class Shape:
    inputs: int = 64
    hidden1: int = 128
    hidden2: int = 64
    classes: int = 10
    dropout: float = 0.3

    def sizes(self) -> list[tuple[int, int]]:
        return [(self.inputs, self.hidden1), (self.hidden1, self.hidden2), (self.hidden2, self.classes)]

    @property
    def parameters(self) -> int:
        return sum(a * b + b for a, b in self.sizes())


def init_weights(shape: Shape, seed: int) -> np.ndarray:
    """Glorot-uniform kernels and zero biases, flattened layer by layer (kernel, then bias)."""
    rng = np.random.default_rng(seed)
    parts = []
    for a, b in shape.sizes():
        limit = math.sqrt(6.0 / (a + b))
        parts.append(rng.uniform(-limit, limit, a * b))
        parts.append(np.zeros(b))
    return np.concatenate(parts)


def unpack(w: np.ndarray, shape: Shape) -> list[tuple[np.ndarray, np.ndarray]]:
    out, i = [], 0
    for a, b in shape.sizes():
        k = w[i: i + a * b].reshape(a, b)
        i += a * b
        out.append((k, w[i: i + b]))
        i += b
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def probabilities(w: np.ndarray, shape: Shape, x: np.ndarray) -> np.ndarray:
    """Class probabilities without dropout."""
    (k1, b1), (k2, b2), (k3, b3) = unpack(w, shape)
    h1 = np.maximum(x @ k1 + b1, 0.0)
    h2 = np.maximum(h1 @ k2 + b2, 0.0)
    return _softmax(h2 @ k3 + b3)


def batch_gradient(w: np.ndarray, shape: Shape, x: np.ndarray, y: np.ndarray, rng: np.random.Generator):
    """Mean cross-entropy, hits and gradient of one training batch, with dropout after layer 1."""
    (k1, b1), (k2, b2), (k3, b3) = unpack(w, shape)
    n = len(y)
    z1 = x @ k1 + b1
    h1 = np.maximum(z1, 0.0)
    keep = 1.0 - shape.dropout
    mask = (rng.random(h1.shape) < keep) / keep
    h1d = h1 * mask
    z2 = h1d @ k2 + b2
    h2 = np.maximum(z2, 0.0)
    p = _softmax(h2 @ k3 + b3)
    loss = float(-np.mean(np.log(np.maximum(p[np.arange(n), y], PROB_FLOOR))))
    hits = int(np.sum(np.argmax(p, axis=1) == y))
    d3 = p.copy()
    d3[np.arange(n), y] -= 1.0
    d3 /= n
    g_k3, g_b3 = h2.T @ d3, d3.sum(axis=0)
    d2 = (d3 @ k3.T) * (z2 > 0)
    g_k2, g_b2 = h1d.T @ d2, d2.sum(axis=0)
    d1 = (d2 @ k2.T) * mask * (z1 > 0)
    g_k1, g_b1 = x.T @ d1, d1.sum(axis=0)
    grad = np.concatenate([g_k1.ravel(), g_b1, g_k2.ravel(), g_b2, g_k3.ravel(), g_b3])
    return loss, hits, grad


def adam_epoch(w, m, v, t, shape: Shape, x: np.ndarray, y: np.ndarray, batch: int, rng: np.random.Generator):
    """One pass over ``x`` in order, in batches; returns weights, moments, step and sums."""
    loss_sum, hits = 0.0, 0
    for start in range(0, len(y), batch):
        xb, yb = x[start: start + batch], y[start: start + batch]
        loss, h, g = batch_gradient(w, shape, xb, yb, rng)
        loss_sum += loss * len(yb)
        hits += h
        t += 1
        m = BETA1 * m + (1 - BETA1) * g
        v = BETA2 * v + (1 - BETA2) * g * g
        lr = LEARNING_RATE * math.sqrt(1 - BETA2 ** t) / (1 - BETA1 ** t)
        w = w - lr * m / (np.sqrt(v) + ADAM_EPS)
    return w, m, v, t, loss_sum, hits


def _matrix(features: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(f, dtype=float) for f in features]) if len(features) else np.zeros((0, 0))


def train(
    train_rows: DataFrame, shape: Shape, epochs: int = 12, batch: int = 32, seed: int = 42,
    validation: DataFrame | None = None, shards: int | None = None, id_col: str = "id",
) -> tuple[np.ndarray, list[dict]]:
    """Trains on ``id, features (array), label`` rows; returns the weights and per-epoch history.

    ``history`` rows hold ``epoch, loss, accuracy`` over the training rows during the epoch
    and, with ``validation``, ``val_loss, val_accuracy`` after it.

    Each epoch trains on ``shards`` random parts side by side and averages their weights. By default
    there is one for each ``PART_ROWS`` rows, rounded up, whatever the cluster, as the result depends
    on their number.
    """
    spark = train_rows.sparkSession
    if shards is None:
        shards = max(1, -(-train_rows.count() // PART_ROWS))
    ship_package(spark)
    w = init_weights(shape, seed)
    m = np.zeros_like(w)
    v = np.zeros_like(w)
    t = 0
    out_schema = StructType([
        StructField("n", LongType()), StructField("loss_sum", DoubleType()), StructField("hits", LongType()),
        StructField("t", LongType()), StructField("w", ArrayType(DoubleType())),
        StructField("m", ArrayType(DoubleType())), StructField("v", ArrayType(DoubleType())),
    ])
    history = []
    for epoch in range(1, epochs + 1):
        state = spark.sparkContext.broadcast((w, m, v, t))

        def run(batches, epoch=epoch, state=state):
            w0, m0, v0, t1 = state.value
            w1, m1, v1 = w0.copy(), m0.copy(), v0.copy()
            rng, n_rows, loss_sum, hits = None, 0, 0.0, 0
            carry_x, carry_y = None, None
            for pdf in batches:
                if not len(pdf):
                    continue
                if rng is None:
                    rng = np.random.default_rng([seed, epoch, int(pdf["_order"].iloc[0] & 0x7FFFFFFF)])
                x, y = _matrix(pdf["features"]), pdf["label"].to_numpy(dtype=int)
                if carry_x is not None:
                    x, y = np.vstack([carry_x, x]), np.concatenate([carry_y, y])
                whole = len(y) - len(y) % batch
                carry_x, carry_y = (x[whole:], y[whole:]) if whole < len(y) else (None, None)
                if whole:
                    w1, m1, v1, t1, ls, h = adam_epoch(w1, m1, v1, t1, shape, x[:whole], y[:whole], batch, rng)
                    n_rows, loss_sum, hits = n_rows + whole, loss_sum + ls, hits + h
            if carry_x is not None:
                w1, m1, v1, t1, ls, h = adam_epoch(w1, m1, v1, t1, shape, carry_x, carry_y, batch, rng)
                n_rows, loss_sum, hits = n_rows + len(carry_y), loss_sum + ls, hits + h
            if n_rows:
                yield pd.DataFrame([{"n": n_rows, "loss_sum": loss_sum, "hits": hits, "t": t1,
                                     "w": w1.tolist(), "m": m1.tolist(), "v": v1.tolist()}])

        order = F.xxhash64(F.col(id_col), F.lit(epoch), F.lit(seed))
        shuffled = (
            train_rows.select(id_col, "features", "label", order.alias("_order"))
            .repartitionById(shards, F.pmod(F.col("_order"), F.lit(shards)).cast("int"))
            .sortWithinPartitions("_order", id_col)
        )
        parts = shuffled.mapInPandas(run, out_schema)
        size = len(w)
        merged = parts.select(
            "n", "loss_sum", "hits", "t",
            array_to_vector(F.concat("w", "m", "v")).alias("_wmv"), F.col("n").cast("double").alias("_weight"),
        ).agg(
            Summarizer.mean(F.col("_wmv"), F.col("_weight")).alias("wmv"), F.sum("n").alias("n"),
            F.sum("loss_sum").alias("loss_sum"), F.sum("hits").alias("hits"), F.max("t").alias("t"),
        ).first()
        state.unpersist()
        wmv = merged["wmv"].toArray()
        w, m, v = wmv[:size], wmv[size: 2 * size], wmv[2 * size:]
        t = int(merged["t"])
        total = int(merged["n"])
        row = {"epoch": epoch, "loss": merged["loss_sum"] / total, "accuracy": merged["hits"] / total}
        if validation is not None:
            score = evaluate(validation, w, shape)
            row.update(val_loss=score["loss"], val_accuracy=score["accuracy"])
        history.append(row)
    return w, history


def evaluate(rows: DataFrame, w: np.ndarray, shape: Shape) -> dict:
    """``n, loss, accuracy`` of weights ``w`` on ``features, label`` rows, summed per partition."""
    spark = rows.sparkSession
    ship_package(spark)
    weights = spark.sparkContext.broadcast(w)
    schema = StructType([StructField("n", LongType()), StructField("loss_sum", DoubleType()), StructField("hits", LongType())])

    def run(batches):
        n, loss_sum, hits = 0, 0.0, 0
        for pdf in batches:
            if not len(pdf):
                continue
            p = probabilities(weights.value, shape, _matrix(pdf["features"]))
            y = pdf["label"].to_numpy(dtype=int)
            n += len(y)
            loss_sum += float(-np.sum(np.log(np.maximum(p[np.arange(len(y)), y], PROB_FLOOR))))
            hits += int(np.sum(np.argmax(p, axis=1) == y))
        yield pd.DataFrame([{"n": n, "loss_sum": loss_sum, "hits": hits}])

    total = rows.select("features", "label").mapInPandas(run, schema).agg(
        F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"), F.sum("hits").alias("hits")
    ).first()
    weights.unpersist()
    n = int(total["n"] or 0)
    return {"n": n, "loss": (total["loss_sum"] / n) if n else None, "accuracy": (total["hits"] / n) if n else None}


def save_weights(spark, w: np.ndarray, shape: Shape, path: str) -> str:
    """Writes the weights and layer sizes as a one-row Parquet table."""
    spark.createDataFrame(
        [(shape.inputs, shape.hidden1, shape.hidden2, shape.classes, float(shape.dropout), [float(x) for x in w])],
        "inputs int, hidden1 int, hidden2 int, classes int, dropout double, weights array<double>",
    ).coalesce(1).write.parquet(path)
    return path


def load_weights(spark, path: str) -> tuple[np.ndarray, Shape]:
    r = spark.read.parquet(path).first()
    return np.asarray(r["weights"], dtype=float), Shape(r["inputs"], r["hidden1"], r["hidden2"], r["classes"], r["dropout"])
