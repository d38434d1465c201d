"""Unit-root tests against plain least squares, simulated random walks, and series without an answer."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quillcast.models.unit_root import augmented_dickey_fuller, p_value


def _plain(x: np.ndarray) -> tuple[int, float]:
    """The chosen lag and statistic by textbook formulas."""
    def fit(k: int, start: int):
        d = np.diff(x)
        rows = [[1.0, x[t], *(d[t - i] for i in range(1, k + 1))] for t in range(start, len(d))]
        a, y = np.array(rows), d[start:]
        inverse = np.linalg.inv(a.T @ a)
        beta = inverse @ a.T @ y
        ssr = ((y - a @ beta) ** 2).sum()
        return ssr, len(y), beta[1] / math.sqrt(ssr / (len(y) - k - 2) * inverse[1, 1])

    most = min(math.ceil(12 * (len(x) / 100) ** 0.25), len(x) // 2 - 2)
    scores = [n * math.log(ssr / n) + 2 * k for k in range(most + 1) for ssr, n, _ in [fit(k, most)]]
    lag = int(np.argmin(scores))
    return lag, fit(lag, lag)[2]


@pytest.mark.parametrize("n", [4, 5, 7, 30, 200])
def test_lag_and_statistic_match_plain_least_squares(n):
    rng = np.random.default_rng(n)
    for _ in range(10):
        x = np.cumsum(rng.normal(size=n) + 0.5 * np.roll(rng.normal(size=n), 1))
        lag, statistic, _ = augmented_dickey_fuller(x)
        expected = _plain(x)
        assert lag == expected[0] and statistic == pytest.approx(expected[1], rel=1e-6)


def test_p_values_match_simulated_random_walks():
    walks = np.cumsum(np.random.default_rng(1).normal(size=(20_000, 500)), axis=1)
    x, d = walks[:, :-1], np.diff(walks)
    x, d = x - x.mean(axis=1, keepdims=True), d - d.mean(axis=1, keepdims=True)
    slope = (x * d).sum(axis=1) / (x * x).sum(axis=1)
    rest = ((d - slope[:, None] * x) ** 2).sum(axis=1) / (x.shape[1] - 2)
    statistics = slope / np.sqrt(rest / (x * x).sum(axis=1))
    for at in (-4.0, -3.43, -2.86, -2.57, -2.0, -1.61, -1.5, -1.0, -0.4, 0.3, 1.0):
        assert p_value(at) == pytest.approx((statistics < at).mean(), abs=0.012)
    assert p_value(-2.86) == pytest.approx(0.05, abs=0.002)


@pytest.mark.parametrize("x", [np.ones(3), np.full(50, 0.1), np.arange(50) * 0.1, np.array([1.0, 2, 1, 2] * 10), np.array([])])
def test_series_without_an_answer(x):
    assert augmented_dickey_fuller(x) is None
