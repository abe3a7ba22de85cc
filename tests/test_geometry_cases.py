"""Hand-made geometry cases with known coverage.

Coordinates are written in metres near (0, 0) and converted to degrees with
the WGS84 scale at the equator, so the expected metres hold to about a metre.
Each case gets its own athlete and its own copy of the route, shifted one
degree east of the previous case, so cases cannot interact.
"""

import math
from datetime import datetime

import pytest

from trailcover import schemas
from trailcover.plans.coverage import CoverageRun

M_PER_DEG_LON = 6378137.0 * math.pi / 180
M_PER_DEG_LAT = 6335439.327 * math.pi / 180  # meridional radius at the equator

MAIN = [(0, 0), (10000, 0)]
CASES = [
    # name, route, activity tracks, expected covered metres
    ("follows", MAIN, [[(1000, 50), (3000, 50)]], 2000),
    ("overlap_opposite", MAIN, [[(1000, 50), (3000, 50)], [(4000, -50), (2000, -50)]], 3000),
    ("far_away", MAIN, [[(1000, 900), (3000, 900)]], 0),
    ("right_angle", MAIN, [[(5000, -1000), (5000, 1000)]], 0),
    ("diagonal", MAIN, [[(4000, -1000), (6000, 1000)]], 400),
    ("leaves_rejoins", MAIN, [[(1000, 0), (2000, 0), (2000, 500), (3000, 500), (3000, 0), (4000, 0)]], 2000),
    ("touches_edge", MAIN, [[(4000, 600), (5000, 200), (6000, 600)]], 0),
    ("past_end", MAIN, [[(9000, 0), (11000, 0)]], 1000),
    ("closed_loop", MAIN, [[(1000, 50), (3000, 50), (3000, -50), (1000, -50), (1000, 50)]], 0),
    ("u_turn", MAIN, [[(1000, 50), (3000, 50), (3000, -50), (1000, -50)]], 0),
    ("crosses_itself", MAIN, [[(1000, 50), (3000, -50), (3000, 50), (1000, -50)]], 1000),
    ("exact_retrace", MAIN, [[(1000, 50), (2000, 60), (3000, 50), (2000, 60), (1000, 50)]], 2000),
    ("retrace_one_edge", MAIN, [[(1000, 50), (3000, 50), (1000, 50)]], 2000),
    ("start_line", [(0, 0), (4000, 0), (4000, 4000), (0, 4000), (0, 0)], [[(0, 500), (0, 0), (500, 0)]], 15000),
    ("rounded_cuts", [(0, 0), (7001, 3003)], [[(1000, 450), (4000, 1700)], [(2000, 880), (5000, 2150)]], 4346.2),
    ("doubles_back", [(0, 0), (2000, 0), (1000, 0), (1000, 3000)], [[(0, 50), (950, 50), (950, 3000)]], 6000),
]


def _track(points, shift_deg):
    return [(x / M_PER_DEG_LON + shift_deg, y / M_PER_DEG_LAT) for x, y in points]


@pytest.fixture(scope="module")
def run(spark):
    routes, acts, athletes = [], [], []
    aid = 1
    for k, (name, route, tracks, _) in enumerate(CASES):
        shift = float(k)
        routes.append((name, _track(route, shift)))
        athletes.append((k,))
        for t in tracks:
            acts.append((aid, k, name, 0.0, 0, 0, 0.0, "Run", datetime(2024, 1, 1), "", _track(t, shift),
                         (0.0, 0.0), (0.0, 0.0), 0.0, 0.0, ""))
            aid += 1
    r = spark.createDataFrame(routes, schemas.ROUTES)
    a = spark.createDataFrame(acts, schemas.ACTIVITIES)
    at = spark.createDataFrame(athletes, schemas.ATHLETES)
    # The lossy relevance test would drop nothing here, but use the exact
    # test so the cases check clipping and measuring alone.
    return CoverageRun(a, r, at, tolerance_deg=0.0)


def test_covered_lengths(run):
    got = {(r.athlete_id, r.route_id): r.covered_length for r in run.stats.collect()}
    for k, (name, _, _, expected) in enumerate(CASES):
        value = got[(k, name)]
        assert value == pytest.approx(expected, abs=1.5), name
    # Every athlete has a row for every route, zero off their own case.
    assert len(got) == len(CASES) * len(CASES)


def test_piece_counts(run):
    counts = {}
    for r in run.pieces.select("activity_id", "route_id").collect():
        counts[r.route_id] = counts.get(r.route_id, 0) + 1
    assert counts.get("follows") == 1
    assert counts.get("leaves_rejoins") == 2
    assert counts.get("crosses_itself") == 3
    assert counts.get("exact_retrace") == 2
    assert counts.get("retrace_one_edge") == 1
    assert counts.get("closed_loop") == 1
    assert "far_away" not in counts
