"""NumPy kernels of the additive forecast model, run per series inside grouped Spark jobs.

Model, on scaled time ``t`` in [0, 1] over the history and scaled values::

    y = trend(t) + sum of Fourier seasonal terms + holiday indicator terms + noise

* linear trend ``k t + m + sum_j delta_j max(t - s_j, 0)``;
* logistic trend ``floor + (cap - floor) sigmoid(k (t - m) + sum_j delta_j max(t - s_j, 0))``.

Values are scaled by ``max |y - floor|`` (``floor`` is 0 for the linear trend). Parameters are
the posterior mode under ``k, m ~ N(0, 5)``, ``delta ~ Laplace(0, 0.05)``, seasonal and holiday
coefficients ``~ N(0, 10)`` and noise ``sigma ~ half-N(0, 0.5)``. The Laplace prior is handled
by iteratively reweighted ridge steps; the logistic trend by damped Gauss-Newton around them.

Intervals come from simulated paths: future changepoints arrive at the historical rate with
Laplace sizes of the mean absolute fitted change, plus Gaussian noise.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np

# Prior scales of the posterior mode (trend slope and offset, changepoint sizes, seasonal and
# holiday coefficients, noise).
TREND_PRIOR_SD = 5.0
CHANGEPOINT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SD = 10.0
HOLIDAY_PRIOR_SD = 10.0
SIGMA_PRIOR_SD = 0.5

# Automatic seasonalities: name, period in days, Fourier order and shortest history span in
# days. A seasonality is also left out unless observations are spaced closer than its period.
SEASONALITIES = [
    ("yearly", 365.25, 10, 730.0),
    ("weekly", 7.0, 3, 14.0),
    ("daily", 1.0, 4, 2.0),
]

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8


@dataclass
class Term:
    component: str
    period: float
    harmonic: int
    fn: str


@dataclass
class AdditiveFit:
    growth: str
    status: str
    d0: float
    span: float
    y_scale: float
    k: float = 0.0
    m: float = 0.0
    changepoints: list[float] = field(default_factory=list)
    deltas: list[float] = field(default_factory=list)
    terms: list[Term] = field(default_factory=list)
    betas: list[float] = field(default_factory=list)
    holidays: list[tuple[str, int]] = field(default_factory=list)
    holiday_betas: list[float] = field(default_factory=list)
    sigma: float = 0.0
    n: int = 0


def seasonal_terms(days: np.ndarray) -> list[Term]:
    """Fourier terms of the seasonalities the history supports."""
    if len(days) < 2:
        return []
    span = float(days.max() - days.min())
    spacing = float(np.min(np.diff(np.unique(days)))) if len(np.unique(days)) > 1 else span
    terms = []
    for name, period, order, min_span in SEASONALITIES:
        if span >= min_span and spacing < period:
            for h in range(1, order + 1):
                terms.append(Term(name, period, h, "sin"))
                terms.append(Term(name, period, h, "cos"))
    return terms


def fourier(days: np.ndarray, terms: list[Term]) -> np.ndarray:
    out = np.empty((len(days), len(terms)))
    for i, tm in enumerate(terms):
        x = 2.0 * math.pi * tm.harmonic * days / tm.period
        out[:, i] = np.sin(x) if tm.fn == "sin" else np.cos(x)
    return out


def changepoint_grid(t: np.ndarray) -> np.ndarray:
    """Up to 25 changepoints at evenly spaced rows of the first 80% of the history."""
    hist = int(math.floor(len(t) * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, max(hist - 1, 0))
    if n_cp == 0:
        return np.zeros(0)
    idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
    return t[idx]


def hinge(t: np.ndarray, cps: np.ndarray) -> np.ndarray:
    return np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(t), 0))


def _gram(a: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(a'a, a'y)``: all a ridge step needs of the data, computed once per design matrix."""
    return a.T @ a, a.T @ y


def _sigma_update(sse: float, n: int) -> float:
    """Mode of sigma given the residual sum of squares under its half-normal prior."""
    # Root of n s + s^2 / v = sse in s = sigma^2, from d/d sigma of n ln sigma + sse / (2 sigma^2) + sigma^2 / (2 v).
    v = SIGMA_PRIOR_SD ** 2
    s2 = (-n + math.sqrt(n * n + 4.0 * sse / v)) * v / 2.0 if sse > 0 else 1e-12
    return math.sqrt(max(s2, 1e-12))


@dataclass
class _Sparse:
    """What the steps for coefficients with a Laplace prior need of one fit."""

    gram: np.ndarray
    target: np.ndarray
    size: np.ndarray
    start: np.ndarray
    slope: np.ndarray  # of all other coefficients on these
    iters: int


def _reweighted_alone(fit: _Sparse) -> np.ndarray:
    found, weighted = fit.start, fit.gram.copy()
    plain = fit.gram.diagonal()
    for _ in range(fit.iters if len(found) else 0):
        weighted.flat[:: len(found) + 1] = plain + fit.size / np.maximum(np.abs(found), 1e-6)
        new = np.linalg.solve(weighted, fit.target)
        move, found = new - found, new
        if np.abs(move).max() < 1e-9 and np.abs(fit.slope @ move).max(initial=0.0) < 1e-9:
            break
    return found


def _reweighted(fits: list[_Sparse]) -> list[np.ndarray]:
    """The sparse coefficients of several fits by IRLS, each until its own steps end.

    One call solves a step of all fits, as calls cost more than the solving of such small systems.
    """
    if len(fits) == 1:
        return [_reweighted_alone(fits[0])]
    width = max(len(f.size) for f in fits)
    if width == 0:
        return [f.start for f in fits]
    gram = np.tile(np.eye(width), (len(fits), 1, 1))
    target, (size, found) = np.zeros((len(fits), width, 1)), np.zeros((2, len(fits), width))
    limits = np.array([f.iters for f in fits])
    for i, f in enumerate(fits):
        k = len(f.size)
        gram[i, :k, :k], target[i, :k, 0], size[i, :k], found[i, :k] = f.gram, f.target, f.size, f.start
    active, now = np.arange(len(fits)), found.copy()
    plain = gram.reshape(len(fits), -1)[:, :: width + 1].copy()
    for step in range(1, limits.max() + 1):
        gram.reshape(len(active), -1)[:, :: width + 1] = plain + size / np.maximum(np.abs(now), 1e-6)
        new = np.linalg.solve(gram, target)
        moves, now = new[:, :, 0] - now, new[:, :, 0]
        ended = np.abs(moves).max(axis=1) < 1e-9
        for j in np.flatnonzero(ended):
            f = fits[active[j]]
            ended[j] = np.abs(f.slope @ moves[j, : len(f.size)]).max(initial=0.0) < 1e-9
        ended |= limits[active] <= step
        if ended.any():
            found[active[ended]] = now[ended]
            active, gram, plain, target, size, now = (x[~ended] for x in (active, gram, plain, target, size, now))
            if not len(active):
                break
    return [found[i, : len(f.size)] for i, f in enumerate(fits)]


def _penalised(
    gram: tuple[np.ndarray, np.ndarray], prec: np.ndarray, l1: np.ndarray, sigma: float, theta: np.ndarray, iters: int = 30
) -> Generator[_Sparse, np.ndarray, np.ndarray]:
    """Mode of a Gaussian likelihood with Gaussian (``prec``) and Laplace (``l1``) priors, by IRLS.

    ``gram`` is :func:`_gram` of the design matrix and target; the data enter only through it.
    Weights change only for the coefficients with a Laplace prior. All others are a linear function
    of those, so they are eliminated once, and :func:`_reweighted` answers for the former alone.
    """
    sparse, rest = np.flatnonzero(l1 > 0), np.flatnonzero(l1 <= 0)
    g = gram[0] / (sigma * sigma)
    g.flat[:: len(prec) + 1] += prec + 1e-10
    rhs = gram[1] / (sigma * sigma)
    cross = g[sparse[:, None], rest]
    solved = np.linalg.solve(g[rest[:, None], rest], np.column_stack([cross.T, rhs[rest]]))
    slope, level = solved[:, :-1], solved[:, -1]
    found = yield _Sparse(g[sparse[:, None], sparse] - cross @ slope, rhs[sparse] - cross @ level, l1[sparse], theta[sparse], slope, iters)
    theta = np.empty(len(prec))
    theta[sparse], theta[rest] = found, level - slope @ found
    return theta


def _priors(n_cp: int, n_seas: int, n_hol: int) -> tuple[np.ndarray, np.ndarray]:
    prec = np.concatenate([
        np.full(2, 1.0 / TREND_PRIOR_SD ** 2), np.zeros(n_cp),
        np.full(n_seas, 1.0 / SEASONALITY_PRIOR_SD ** 2), np.full(n_hol, 1.0 / HOLIDAY_PRIOR_SD ** 2),
    ])
    l1 = np.concatenate([np.zeros(2), np.full(n_cp, 1.0 / CHANGEPOINT_PRIOR_SCALE), np.zeros(n_seas + n_hol)])
    return prec, l1


#: Fits that take their steps together, and the values that all but the last of them hold at most.
TOGETHER, VALUES_TOGETHER = 16, 50_000


def fit_many(series: Iterable[dict]) -> Iterator[AdditiveFit]:
    """:func:`fit` for the arguments of each series, in their order and faster than one by one."""
    waiting: list[dict] = []
    for one in series:
        waiting.append(one)
        if len(waiting) == TOGETHER or sum(len(w["days"]) for w in waiting) > VALUES_TOGETHER:
            yield from _fitted(waiting)
            waiting = []
    yield from _fitted(waiting)


def _fitted(series: list[dict]) -> list[AdditiveFit]:
    fits = [_steps(**s) for s in series]
    done: list[AdditiveFit | None] = [None] * len(fits)
    answers: dict[int, np.ndarray | None] = dict.fromkeys(range(len(fits)))
    while answers:
        asked = {}
        for i, answer in answers.items():
            try:
                asked[i] = fits[i].send(answer)
            except StopIteration as end:
                done[i] = end.value
        answers = dict(zip(asked, _reweighted(list(asked.values())))) if asked else {}
    return done


def fit(
    days: np.ndarray, y: np.ndarray, growth: str = "linear", cap: np.ndarray | None = None,
    floor: np.ndarray | None = None, holiday_x: np.ndarray | None = None, holiday_names: list[tuple[str, int]] | None = None,
    outer: int = 25,
) -> AdditiveFit:
    """Fits one series. ``days`` are days since the epoch; rows with missing ``y`` are ignored."""
    return _fitted([dict(days=days, y=y, growth=growth, cap=cap, floor=floor, holiday_x=holiday_x, holiday_names=holiday_names, outer=outer)])[0]


def _steps(
    days: np.ndarray, y: np.ndarray, growth: str = "linear", cap: np.ndarray | None = None,
    floor: np.ndarray | None = None, holiday_x: np.ndarray | None = None, holiday_names: list[tuple[str, int]] | None = None,
    outer: int = 25,
) -> Generator[_Sparse, np.ndarray, AdditiveFit]:
    """The steps of :func:`fit`, which ask for the sparse coefficients in between."""
    days = np.asarray(days, dtype=float)
    y = np.asarray(y, dtype=float)
    keep = np.isfinite(y) & np.isfinite(days)
    if growth == "logistic":
        cap = np.asarray(cap, dtype=float)
        floor = np.asarray(floor, dtype=float)
        keep &= np.isfinite(cap) & np.isfinite(floor) & (cap > floor)
    holiday_names = holiday_names or []
    hx = np.zeros((len(days), 0)) if holiday_x is None else np.asarray(holiday_x, dtype=float)
    days, y, hx = days[keep], y[keep], hx[keep]
    if growth == "logistic":
        cap, floor = cap[keep], floor[keep]
    else:
        floor = np.zeros(len(y))
    n = len(y)
    if n < 2 or days.max() == days.min():
        return AdditiveFit(growth, "too short", float(days.min()) if n else 0.0, 1.0, 1.0, n=n)
    order = np.argsort(days, kind="stable")
    days, y, hx, floor = days[order], y[order], hx[order], floor[order]
    if growth == "logistic":
        cap = cap[order]
    d0, span = float(days[0]), float(days[-1] - days[0])
    t = (days - d0) / span
    y_scale = float(np.max(np.abs(y - floor)))
    y_scale = y_scale if y_scale > 0 else 1.0
    ys = (y - floor) / y_scale
    cps = changepoint_grid(t)
    terms = seasonal_terms(days)
    xs = fourier(days, terms)
    h = hinge(t, cps)
    extra = np.hstack([xs, hx])
    prec, l1 = _priors(len(cps), xs.shape[1], hx.shape[1])
    sigma = max(float(np.std(ys)), 1e-3)

    if growth == "linear":
        a = np.hstack([t[:, None], np.ones((n, 1)), h, extra])
        theta = np.zeros(a.shape[1])
        theta[:2] = np.polyfit(t, ys, 1) if n > 1 else [0.0, float(ys[0])]
        gram = _gram(a, ys)
        for _ in range(outer):
            theta = yield from _penalised(gram, prec, l1, sigma, theta)
            sse = float(np.sum((ys - a @ theta) ** 2))
            new_sigma = _sigma_update(sse, n)
            if abs(new_sigma - sigma) <= 1e-9 * sigma:
                sigma = new_sigma
                break
            sigma = new_sigma
        k, m = float(theta[0]), float(theta[1])
    else:
        caps = (cap - floor) / y_scale
        r = np.clip(ys / caps, 0.02, 0.98)
        slope, icpt = np.polyfit(t, np.log(r / (1 - r)), 1)
        k0 = float(slope) if abs(slope) > 1e-6 else 1e-6
        theta = np.zeros(2 + len(cps) + extra.shape[1])
        # A row for each coefficient: all days of one are next to each other.
        h, extra = np.ascontiguousarray(h.T), np.ascontiguousarray(extra.T)
        theta[0], theta[1] = k0, float(-icpt / k0)

        def reached(th: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float, float]:
            """Fitted values, the sigmoid part of them, their squared error, and both penalties."""
            z = th[2: 2 + len(cps)] @ h
            z += th[0] * (t - th[1])
            np.minimum(np.maximum(z, -60, out=z), 60, out=z)
            s = 1.0 / (1.0 + np.exp(-z))
            f = caps * s + th[2 + len(cps):] @ extra
            off = ys - f
            return f, s, float((off * off).sum()), 0.5 * float((prec * th * th).sum()), float((l1 * np.abs(th)).sum())

        jac = np.vstack([np.empty((2 + len(cps), n)), extra])
        f, s, sse, ridge, lasso = reached(theta)
        for _ in range(outer * 2):
            ds = caps * s * (1 - s)
            jac[0], jac[1] = ds * (t - theta[1]), -ds * theta[0]
            np.multiply(ds, h, out=jac[2: 2 + len(cps)])
            target = ys - f + theta @ jac
            proposal = yield from _penalised(_gram(jac.T, target), prec, l1, sigma, theta, iters=10)
            cur = sse / (2 * sigma * sigma) + ridge + lasso
            alpha, new, start = 1.0, cur, theta
            while alpha > 1e-4:
                cand = start + alpha * (proposal - start)
                there = reached(cand)
                new = there[2] / (2 * sigma * sigma) + there[3] + there[4]
                if new <= cur:
                    theta, (f, s, sse, ridge, lasso) = cand, there
                    break
                alpha /= 2.0
            new_sigma = _sigma_update(sse, n)
            settled = cur - new <= 1e-10 * abs(cur) and abs(new_sigma - sigma) <= 1e-9 * sigma
            sigma = new_sigma
            if settled:
                break
        k, m = float(theta[0]), float(theta[1])

    deltas = theta[2: 2 + len(cps)]
    coefs = theta[2 + len(cps):]
    return AdditiveFit(
        growth=growth, status="ok", d0=d0, span=span, y_scale=y_scale, k=k, m=m,
        changepoints=[float(v) for v in cps], deltas=[float(v) for v in deltas], terms=terms,
        betas=[float(v) for v in coefs[: len(terms)]], holidays=list(holiday_names),
        holiday_betas=[float(v) for v in coefs[len(terms):]], sigma=float(sigma), n=n,
    )


def trend_scaled(t: np.ndarray, growth: str, k: float, m: float, cps: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Linear trend in scaled units, or the logistic trend's sigmoid argument ``z``."""
    h = hinge(t, cps) @ deltas if len(cps) else np.zeros(len(t))
    return k * t + m + h if growth == "linear" else k * (t - m) + h


def predict_linear(model: AdditiveFit, days: np.ndarray) -> np.ndarray:
    """Point forecast of a usable linear fit without holidays; ``days`` as in :func:`fit`."""
    t = (days - model.d0) / model.span
    trend = trend_scaled(t, "linear", model.k, model.m, np.array(model.changepoints), np.array(model.deltas))
    return model.y_scale * (trend + fourier(days, model.terms) @ np.array(model.betas))


def simulate_bounds(
    t: np.ndarray, growth: str, k: float, m: float, cps: np.ndarray, deltas: np.ndarray, sigma: float,
    y_scale: float, seasonal: np.ndarray, cap: np.ndarray | None, floor: np.ndarray | None,
    ci: float, draws: int, seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper quantiles ``(1 -+ ci) / 2`` of simulated values at scaled times ``t``.

    ``seasonal`` is the fitted non-trend part on the original scale. Past ``t = 1`` each path
    draws changepoints at the historical rate with Laplace sizes of the mean absolute change.
    """
    rng = np.random.default_rng(seed)
    t = np.asarray(t, dtype=float)
    base = trend_scaled(t, growth, k, m, cps, deltas)
    rate = float(len(cps))
    scale = float(np.mean(np.abs(deltas))) + 1e-8 if len(deltas) else 1e-8
    t_end = float(t.max()) if len(t) else 1.0
    owner = where = size = np.zeros(0)
    if t_end > 1.0 and rate > 0:
        counts = rng.poisson(rate * (t_end - 1.0), draws)
        owner = np.repeat(np.arange(draws), counts)
        where = rng.uniform(1.0, t_end, len(owner))
        size = rng.laplace(0.0, scale, len(owner))
    lo_q, hi_q = (1.0 - ci) / 2.0, (1.0 + ci) / 2.0
    lower, upper = np.empty(len(t)), np.empty(len(t))
    # Columns in chunks keep the draws x times matrix to about two million values.
    step = max(1, 2_000_000 // max(draws, 1))
    for c0 in range(0, len(t), step):
        cols = slice(c0, c0 + step)
        tc = t[cols]
        ahead = np.flatnonzero(tc > 1.0)
        z = np.tile(base[cols][ahead], (draws, 1))
        if len(owner) and len(ahead):
            for k0 in range(0, len(owner), 4096):
                sl = slice(k0, k0 + 4096)
                contrib = np.maximum(tc[ahead][None, :] - where[sl, None], 0.0) * size[sl, None]
                np.add.at(z, owner[sl], contrib)

        def level(z: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
            """Values without noise for trends ``z`` at some of the times."""
            if growth == "linear":
                return z * y_scale + seasonal[cols][at]
            low, high = floor[cols][at], cap[cols][at]
            return low + (high - low) / (1.0 + np.exp(-np.clip(z, -60, 60))) + seasonal[cols][at]

        # Up to t = 1 all paths have the same trend, so the noise alone decides their order.
        low, high, noise = _noise(rng, draws, len(tc), lo_q, 1.0 - hi_q, ahead)
        known = level(base[cols], slice(None))
        lower[cols] = _between(known + low * sigma * y_scale, lo_q * (draws - 1))
        upper[cols] = _between(known + high * sigma * y_scale, (1.0 - hi_q) * (draws - 1))
        if len(ahead):
            paths = level(z, ahead) + noise * sigma * y_scale
            lower[cols][ahead], upper[cols][ahead] = np.quantile(paths, [lo_q, hi_q], axis=0)
    return lower, upper


def _between(pair: np.ndarray, place: float) -> np.ndarray:
    """The value at ``place`` in an order of values, from the two around it."""
    return pair[0] + (pair[1] - pair[0]) * (place - math.floor(place))


def _noise(
    rng: np.random.Generator, draws: int, count: int, low: float, high: float, whole: np.ndarray, far: bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ``draws`` standard normal values in each column, the two around a share from below and from above.

    Third come all values of the ``whole`` columns. Values are drawn a few rows at a time, and only those
    ``far`` enough out to be among the ones sought are kept and sorted; should a column have too few, all are.
    """
    before = rng.bit_generator.state
    places = [math.floor(q * (draws - 1)) for q in (low, high)]
    cuts = []
    for place in places:
        share = (place + 2) / draws
        share += 6.0 * math.sqrt(share / draws)
        cuts.append(NormalDist().inv_cdf(share) if far and share < 0.5 else math.inf)
    kept: tuple[list, list] = ([], [])
    noise = np.empty((draws, len(whole)))
    rows = np.empty((max(1, min(draws, 65_536 // max(count, 1))), count))
    for start in range(0, draws, len(rows)):
        some = rows[: draws - start]
        rng.standard_normal(out=some)
        noise[start : start + len(some)] = some[:, whole]
        flat = some.ravel()
        for found, outer in zip(kept, (flat < cuts[0], flat > -cuts[1])):
            at = np.flatnonzero(outer)
            found.append((at % count, flat[at]))
    ends = []
    for found, place, sign in zip(kept, places, (1.0, -1.0)):
        column = np.concatenate([c for c, _ in found])
        values = sign * np.concatenate([v for _, v in found])
        sizes = np.bincount(column, minlength=count)
        second = min(place + 1, draws - 1)
        if sizes.min() <= second:
            rng.bit_generator.state = before
            return _noise(rng, draws, count, low, high, whole, far=False)
        order = np.argsort(column.astype("uint16") if count < 65_536 else column, kind="stable")
        table = np.full((count, sizes.max()), np.inf)
        table[np.arange(table.shape[1]) < sizes[:, None]] = values[order]
        table.sort(axis=1)
        ends.append(sign * table[:, [place, second]].T)
    return ends[0], ends[1], noise
