"""The grid-keyed distance join equals brute force, whatever the cell size.

Lines are random but made up for the test.  The brute force compares every
segment pair with an independent great-circle formula on 3-D unit vectors.
"""

import numpy as np
import pytest

from trailcover.functions.geodesy import SPHERE_RADIUS_M
from trailcover.operators.relevance import pair_min_distance

TRACK = "track array<struct<lon:double,lat:double>>"


def _lines(rng, n, k_max, id_fmt):
    out = []
    for i in range(n):
        k = int(rng.integers(2, k_max))
        lon0, lat0 = -1.0 + rng.uniform(0, 0.05), 52.0 + rng.uniform(0, 0.05)
        pts = [(float(round(lon0 + rng.normal(0, 0.004) * j, 5)), float(round(lat0 + rng.normal(0, 0.003) * j, 5)))
               for j in range(k)]
        out.append((id_fmt(i), pts))
    return out


def _vec(lon, lat):
    lo, la = np.radians(lon), np.radians(lat)
    return np.array([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)])


def _point_arc(p, a, b):
    n = np.cross(a, b)
    nn = np.linalg.norm(n)

    def ang(u, v):
        return np.arctan2(np.linalg.norm(np.cross(u, v)), np.dot(u, v))

    ends = min(ang(p, a), ang(p, b))
    if nn > 0 and np.dot(np.cross(a, p), n) > 0 and np.dot(np.cross(p, b), n) > 0:
        return min(ends, abs(np.arcsin(np.dot(p, n) / nn)))
    return ends


def _seg_dist(a0, a1, b0, b1):
    A0, A1, B0, B1 = (_vec(*p) for p in (a0, a1, b0, b1))
    n1, n2 = np.cross(A0, A1), np.cross(B0, B1)
    if np.dot(n1, B0) * np.dot(n1, B1) < 0 and np.dot(n2, A0) * np.dot(n2, A1) < 0:
        return 0.0
    return SPHERE_RADIUS_M * min(_point_arc(A0, B0, B1), _point_arc(A1, B0, B1),
                                 _point_arc(B0, A0, A1), _point_arc(B1, A0, A1))


def _brute(acts, routes, within):
    out = {}
    for aid, ap in acts:
        for rid, rp in routes:
            d = min(_seg_dist(ap[i], ap[i + 1], rp[j], rp[j + 1])
                    for i in range(len(ap) - 1) for j in range(len(rp) - 1)
                    if ap[i] != ap[i + 1] and rp[j] != rp[j + 1])
            if d <= within:
                out[(aid, rid)] = d
    return out


@pytest.mark.parametrize("cell_deg", [0.002, 0.01, 0.05])
def test_grid_join_equals_brute_force(spark, cell_deg):
    rng = np.random.default_rng(7)
    acts = _lines(rng, 25, 7, lambda i: i)
    routes = _lines(rng, 4, 9, lambda i: f"r{i}")
    within = 300.0
    a = spark.createDataFrame(acts, f"activity_id long, {TRACK}")
    r = spark.createDataFrame(routes, f"route_id string, {TRACK}")
    got = {(row.activity_id, row.route_id): row.min_m
           for row in pair_min_distance(a, r, within, cell_deg=cell_deg).collect()}
    want = _brute(acts, routes, within)
    # Pairs within 0.5 m of the radius may fall either way.
    assert {k for k, v in want.items() if v < within - 0.5} <= set(got)
    assert set(got) <= set(want) | {k for k, v in got.items() if v > within - 0.5}
    for k in set(got) & set(want):
        assert got[k] == pytest.approx(want[k], abs=0.05)
