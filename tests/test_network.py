"""The glyph network: gradients, data-parallel training, exact ranks and job outputs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quillcast.models import network
from quillcast.plans import specimens


def test_gradient_matches_finite_differences():
    shape = network.Shape(inputs=5, hidden1=4, hidden2=3, classes=3, dropout=0.0)
    rng = np.random.default_rng(0)
    w = network.init_weights(shape, 1) + rng.normal(0, 0.1, shape.parameters)
    x, y = rng.normal(size=(7, 5)), rng.integers(0, 3, 7)
    loss, _, g = network.batch_gradient(w, shape, x, y, np.random.default_rng(2))
    for i in rng.choice(shape.parameters, 15, replace=False):
        step = np.zeros_like(w)
        step[i] = 1e-6
        up, _, _ = network.batch_gradient(w + step, shape, x, y, np.random.default_rng(2))
        down, _, _ = network.batch_gradient(w - step, shape, x, y, np.random.default_rng(2))
        assert (up - down) / 2e-6 == pytest.approx(g[i], rel=1e-4, abs=1e-7)
