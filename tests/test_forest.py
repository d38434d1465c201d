"""Random forest jobs: a separable fixture, class weights, and learned quality on the stored table."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quillcast.models import deep_forest
from quillcast.plans import specimens


def test_classification_report_shape(spark, sf01):
    rep = specimens.forest_classification_job(spark, sf01).toPandas().set_index("class_name")
    assert set(rep.index) == {"amber", "basalt", "cobalt", "macro avg", "weighted avg"}
    total = rep.loc[["amber", "basalt", "cobalt"], "support"].sum()
    assert rep.loc["macro avg", "support"] == total == rep.loc["weighted avg", "support"]
    if total >= 200:
        assert rep.loc["weighted avg", "f1"] >= 0.6


def test_balanced_forest_recall(spark, sf01):
    rep = specimens.balanced_forest(spark, sf01).toPandas().set_index("class_name")
    assert set(rep.index) == {"amber", "basalt", "cobalt", "macro avg"}
    assert rep.loc["macro avg", "recall"] == pytest.approx(rep.loc[["amber", "basalt", "cobalt"], "recall"].mean())
    if rep.loc["macro avg", "support"] >= 200:
        assert rep.loc["macro avg", "recall"] >= 0.6


def test_trees_grow_until_classes_are_apart():
    # Made up: classes alternate along the one feature.
    bins = np.repeat(np.arange(32, dtype="uint8"), 40)[:, None]
    label = (np.arange(32) % 2).repeat(40)
    tree = deep_forest.grow(bins, label, 2, math.inf, np.random.default_rng(1))
    ends = deep_forest.follow(bins, tree["feature"], tree["cut"], tree["left"])
    assert (tree["share"].reshape(-1, 2)[ends].argmax(axis=1) == label).all()
    stump = deep_forest.grow(bins, label, 2, 1, np.random.default_rng(1))
    assert len(stump["feature"]) == 3 and stump["left"].tolist() == [1, -1, -1]
