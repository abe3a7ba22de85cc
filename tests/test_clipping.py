"""Clipping whole tracks, against clipping every segment by itself."""

import random

from trailcover.functions.tracks import explode_segments
from trailcover.operators import corridor, routes

TRACK = "array<struct<lon: double, lat: double>>"


def wander(pick, n, step):
    """A made-up line of ``n`` points from near (0, 50)."""
    x, y, line = pick.uniform(0, 0.05), 50 + pick.uniform(0, 0.05), []
    for _ in range(n):
        x, y = x + pick.uniform(-step, 1.5 * step), y + pick.uniform(-step, step)
        line.append((round(x, 5), round(y, 5)))
    return line


def test_runs_equal_those_of_single_segments(spark):
    pick = random.Random(3)
    lines = spark.createDataFrame([(r, wander(pick, 200, 0.003)) for r in "ab"], f"id string, track {TRACK}")
    tracks = spark.createDataFrame([(k, wander(pick, pick.choice([2, 30, 300]), 0.002)) for k in range(40)] + [(40, [(0.0, 50.0)]), (41, [])],
                                   f"activity_id long, track {TRACK}")
    pairs = tracks.select("activity_id").crossJoin(lines.selectExpr("id AS route_id"))
    segments = routes.route_segments(lines).cache()
    single = corridor.corridor_runs(corridor.corridor_candidates(explode_segments(tracks, "track", ["activity_id"]), pairs, segments))
    rows = lambda runs: sorted((r.activity_id, r.route_id, round(r.s0, 9), round(r.s1, 9)) for r in runs.collect())
    found = rows(corridor.track_runs(tracks, pairs, segments))
    assert len(found) > 100 and found == rows(single)


def test_a_track_is_clipped_as_one_row(spark):
    """However many points it has, and however many parts its route has."""
    way = [(i / 1000, 50.0) for i in range(100)]
    track = spark.createDataFrame([(1, way)], f"activity_id long, track {TRACK}")
    line = spark.createDataFrame([("r", way)], f"id string, track {TRACK}")
    pairs = spark.createDataFrame([(1, "r")], "activity_id long, route_id string")
    segments = routes.route_segments(line).localCheckpoint()
    found = corridor.track_runs(track, pairs, segments)
    assert [(r.s0, r.s1) for r in found.collect()] == [(0.0, 99.0)]
    # The only rows per segment are those of the route.
    assert "posexplode" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_track_meets_its_route_once(spark):
    """However many parts of the route are near, the track is not copied for each."""
    line = spark.createDataFrame([("r", [(i / 1000, 50.0) for i in range(300)])], f"id string, track {TRACK}")
    assert [len(r.parts) > 1 for r in corridor.route_parts(routes.route_segments(line), 200.0).collect()] == [True]
