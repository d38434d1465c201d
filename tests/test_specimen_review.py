"""Drift between groups of rows, and labels that do not fit their measurements."""

from __future__ import annotations

import random

import pytest

from quillcast.operators.drift import distance_from_rest
from quillcast.plans import specimen_review


def _brute_force(own: list[float], rest: list[float]) -> float:
    return max(abs(sum(x <= v for x in own) / len(own) - sum(x <= v for x in rest) / len(rest)) for v in own + rest)


def test_distance_equals_brute_force_on_uneven_groups(spark):
    draw = random.Random(3)
    rows = [(g, float(draw.randint(0, 12) + shift)) for g, n, shift in (("a", 300, 0), ("b", 40, 3), ("c", 1, 0)) for _ in range(n)]
    rows += [("a", None), ("b", float("nan")), ("none", None), ("c", -0.0), ("a", float("inf"))]
    df = spark.createDataFrame(rows, "team string, x double").selectExpr("*", "x as `group`", "x * x * x as cube")
    found = {(r["team"], r["measurement"]): r for r in distance_from_rest(df, "team", ["group", "cube"]).collect()}
    assert len(found) == 8
    for team in "abc":
        own = [v for g, v in rows if g == team and v is not None and v == v]
        rest = [v for g, v in rows if g != team and v is not None and v == v]
        for column in ("group", "cube"):
            row = found[team, column]
            assert (row["n"], row["n_rest"]) == (len(own), len(rest))
            assert row["distance"] == pytest.approx(_brute_force(own, rest))
    assert (found["none", "group"]["missing"], found["none", "group"]["distance"]) == (1, None)
    assert distance_from_rest(df.where("false"), "team", ["group"]).count() == 0


def test_wrong_labels_are_suspect(spark):
    """The rows are made up: one feature tells the classes apart, and 2% of the labels are changed."""
    draw = random.Random(5)
    rows, changed = [], set()
    for i in range(900):
        label = i % 3
        x = label * 10 + draw.random() * 5
        if draw.random() < 0.02:
            changed.add(i)
            label = (label + draw.choice((1, 2))) % 3
        rows.append((i, label, x, *[draw.random() if draw.random() > 0.05 else None for _ in range(12)]))
    features = [f"f{k}" for k in range(13)]
    df = spark.createDataFrame(rows, "id bigint, label int, " + ", ".join(f"{f} double" for f in features))
    found = {r["id"]: r for r in specimen_review.review_labels(df, "id", features).collect()}
    assert sorted(found) == list(range(900))
    suspects = {i for i, r in found.items() if r["suspect"]}
    assert len(suspects & changed) >= 0.9 * len(changed)
    assert len(suspects - changed) <= 0.05 * (900 - len(changed))
    assert all(0 <= r["p_label"] <= 1 for r in found.values())
    assert specimen_review.review_labels(df.where("false"), "id", features).count() == 0


def test_every_specimen_is_reviewed(spark, sf01):
    found = specimen_review.label_review_job(spark, sf01)
    assert dict(found.dtypes) == {"specimen_id": "bigint", "label": "int", "predicted": "int", "p_label": "double", "suspect": "boolean"}
    assert found.select("specimen_id").distinct().count() == found.count() == specimen_review.specimens(spark, sf01).count()
