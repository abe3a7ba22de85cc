"""Reports on made-up sections and tracks, against counting one by one."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from trailcover import schemas
from trailcover.operators import heatmap
from trailcover.plans import analytics, jobs

SECTIONS = ("athlete_id long, route_id string, activity_id long, start_date timestamp, start_frac double, end_frac double, "
            "start_m double, end_m double")


def test_earliest_cover_equals_trying_every_section(spark):
    rng = random.Random(5)
    rows = []
    for activity in range(150):
        a, b = sorted(rng.sample(range(257), 2))
        # Athlete 1 has most sections; some start at the same time.
        rows.append((1 + (activity % 7 == 0), "r", activity, dt.datetime(2024, 1, 1 + rng.randrange(28)), a / 256, b / 256, a * 10.0, b * 10.0))
    found = analytics.earliest_cover(spark.createDataFrame(rows, SECTIONS)).collect()
    for athlete in (1, 2):
        mine = [r for r in rows if r[0] == athlete]
        got = {}
        for r in (r for r in found if r.athlete_id == athlete):
            assert (r.lo_m, r.hi_m) == (r.lo * 2560, r.hi * 2560)
            for unit in range(round(r.lo * 256), round(r.hi * 256)):
                assert unit not in got
                got[unit] = r.activity_id
        want = {}
        for unit in range(256):
            over = [(r[3], r[2]) for r in mine if r[4] * 256 <= unit < r[5] * 256]
            if over:
                want[unit] = min(over)[1]
        assert got == want


def tiles_by_sampling(points, zoom):
    """Tiles of very many points along a line; it misses only tiles that the line barely touches."""
    n = 1 << zoom
    on_map = [((lon + 180) / 360 * n, (1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * n) for lon, lat in points]
    found = set()
    for (x0, y0), (x1, y1) in zip(on_map, on_map[1:] or on_map):
        for i in range(20001):
            t = i / 20000
            found.add((math.floor(x0 + t * (x1 - x0)), math.floor(y0 + t * (y1 - y0))))
    return {(x, y) for x, y in found if 0 <= x < n and 0 <= y < n}


def test_tracks_pass_through_tiles_between_their_points(spark):
    rng = random.Random(3)
    tracks = {i: [(rng.uniform(-180, 180), rng.uniform(-84, 84)) for _ in range(4)] for i in range(6)}
    tracks |= {10: [(0.0, 0.0)], 11: [(-90.0, 10.0), (-90.0, -10.0)], 12: [(-1.0, 0.0), (1.0, 0.0)], 13: [(10.0, 80.0), (10.0, 89.9)], 14: [], 15: None}
    table = lambda reverse: spark.createDataFrame(
        [(i, i % 3, t and [{"lon": x, "lat": y} for x, y in (t[::-1] if reverse else t)]) for i, t in tracks.items()],
        f"id long, athlete_id long, summary_track {schemas.TRACK.simpleString()}")
    found = {}
    for r in heatmap.track_tiles(table(False), 4).collect():
        found.setdefault(r.id, set()).add((r.tile_x, r.tile_y))
    for i, track in tracks.items():
        want = tiles_by_sampling(track, 4) if track else set()
        assert want <= found.get(i, set()) and len(found.get(i, set()) - want) <= 1, i
    # A point on a border belongs to the tile to the east and south.
    assert found[10] == {(8, 8)} and found[11] == {(4, 7), (4, 8)} and found[12] == {(7, 8), (8, 8)}
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(heatmap.track_heatmap(table(True), 4)) == rows(heatmap.track_heatmap(table(False), 4))


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def by_key(rows, value):
    return {(r.athlete_id, r.route_id): r[value] for r in rows}


def test_new_ground_adds_up_to_the_covered_length(spark, root):
    covered = by_key(jobs.covered_length(spark, root).collect(), "covered_length")
    new = jobs.new_ground_per_activity(spark, root).groupBy("athlete_id", "route_id").agg(F.sum("new_m").alias("m")).where("m > 0").collect()
    assert by_key(new, "m") == pytest.approx(covered, abs=1e-6)


def test_trips_are_apart_and_cover_the_route_together(spark, root):
    covered = by_key(jobs.covered_length(spark, root).collect(), "covered_length")
    trips = {}
    for r in jobs.route_trips(spark, root).orderBy("first_day").collect():
        trips.setdefault((r.athlete_id, r.route_id), []).append(r)
    assert covered.keys() <= trips.keys()
    for key, of_key in trips.items():
        assert all((b.first_day - a.last_day).days > 1 for a, b in zip(of_key, of_key[1:]))
        assert sum(t.covered_m for t in of_key) >= covered.get(key, 0) - 1e-6
        assert max(t.covered_m for t in of_key) <= covered.get(key, 0) + 1e-6


def test_deleting_everything_leaves_every_statistic_stale(spark, root):
    run = jobs.coverage_run(spark, root)
    covered = by_key(run.covered.where("covered_length > 0.01").collect(), "covered_length")
    found = analytics.stale_route_stats(run, run.activities.select("id")).collect()
    assert by_key(found, "stored_length") == pytest.approx(covered) and {r.fresh_length for r in found} == {0.0}
    assert not analytics.stale_route_stats(run, run.activities.select("id").limit(0)).collect()


def test_current_versions_are_the_stored_activities(spark, root):
    versions = jobs.activity_versions(spark, root).collect()
    stored = jobs.apply_webhook_events(spark, root).select("id", "athlete_id", "name", "activity_type").collect()
    assert sorted((v.id, v.athlete_id, v.name, v.activity_type) for v in versions if v.ended_by is None) == sorted(map(tuple, stored))
    before = {}
    for v in sorted(versions, key=lambda v: (v.id, v.version)):
        last = before.get(v.id)
        assert v.version == (last.version + 1 if last else 1)
        assert last is None or (last.to_seq == v.from_seq if last.ended_by == "update" else last.to_seq < v.from_seq)
        before[v.id] = v
