"""Douglas-Peucker: the documented example and a brute-force recursive version."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from trailcover.functions import simplify
from trailcover.functions.simplify import dp_keep_indices


def brute(x, y, tol):
    def rec(lo, hi):
        if hi - lo < 2:
            return []
        ax, ay, bx, by = x[lo], y[lo], x[hi], y[hi]
        best, bi = -1.0, None
        for k in range(lo + 1, hi):
            dx, dy = bx - ax, by - ay
            l2 = dx * dx + dy * dy
            t = 0.0 if l2 == 0 else min(1.0, max(0.0, ((x[k] - ax) * dx + (y[k] - ay) * dy) / l2))
            d = (x[k] - ax - t * dx) ** 2 + (y[k] - ay - t * dy) ** 2
            if d > best:
                best, bi = d, k
        if best > tol * tol:
            return rec(lo, bi) + [bi] + rec(bi, hi)
        return []
    n = len(x)
    if n <= 2:
        return list(range(n))
    return [0] + rec(0, n - 1) + [n - 1]


def test_example():
    x = np.array([0.0, 0.01, 0.02])
    y = np.array([0.0, 0.0009, 0.0])
    assert list(dp_keep_indices(x, y, 0.001)) == [0, 2]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(-300, 300), st.integers(-300, 300)), min_size=1, max_size=40),
       st.sampled_from([0.0, 0.0005, 0.001, 0.003]))
def test_matches_recursive_version(points, tol):
    # Points on the 1e-5 degree grid, including repeats and closed lines.
    x = np.array([p[0] * 1e-5 for p in points])
    y = np.array([p[1] * 1e-5 for p in points])
    assert list(dp_keep_indices(x, y, tol)) == brute(list(x), list(y), tol)


def test_lines_of_a_batch_do_not_mix(monkeypatch):
    """Long, short, empty and missing lines, split together."""
    monkeypatch.setattr(simplify, "POINTS_AT_ONCE", 50)
    pick = np.random.default_rng(3)
    lines = [None if n == 7 else pick.integers(-300, 300, (n, 2)) * 1e-5 for n in [*range(9), 60, 0, 130, 2, 7, 1]]
    tracks = pa.array([None if t is None else [{"lon": x, "lat": y} for x, y in t] for t in lines],
                      pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())])))
    kept = simplify._dp_indices_batch(tracks, pa.array([0.001] * len(lines))).to_pylist()
    assert kept == [None if t is None else brute(t[:, 0], t[:, 1], 0.001) for t in lines]
