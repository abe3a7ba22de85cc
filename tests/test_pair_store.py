"""The stored ledger and derived tables: what a batch rewrites, and what changed routes lead to."""

import os
from datetime import datetime

import pytest

from trailcover import schemas
from trailcover.plans.coverage import CoverageRun
from trailcover.plans.pair_store import PairStore, changed_routes, reprocess_changed_routes

NOON = datetime(2024, 6, 1, 12)


def line(first: float, last: float, lat: float = 50.0) -> list:
    """A track eastwards, a vertex every 0.002 degrees."""
    return [(first + 0.002 * i, lat) for i in range(round((last - first) / 0.002) + 1)]


def files(folder: str) -> set[str]:
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.fixture(scope="module")
def small(spark):
    """Two routes, and activities along them, past them and without a track."""
    acts = [(1, 10, line(0.0, 0.02)), (2, 10, line(0.01, 0.04)), (3, 20, line(0.0, 0.03, 51.0)), (4, 20, line(5, 5.01)), (5, 20, None)]
    activities = spark.createDataFrame(acts, f"id long, athlete_id long, summary_track {schemas.TRACK.simpleString()}")
    routes = spark.createDataFrame([("north", line(0.0, 0.05, 51.0)), ("south", line(0.0, 0.05))], schemas.ROUTES)
    pairs = [(f"{a[0]}:{r}", a[0], r, False, None, NOON) for a in acts for r in ("north", "south")] + [("x", 99, "north", False, None, NOON)]
    return activities, routes, spark.createDataFrame([(10,), (20,), (30,)], "id long"), spark.createDataFrame(pairs, schemas.PROCESSING)


def lengths(stats) -> dict:
    return {(r.athlete_id, r.route_id): r.covered_length for r in stats.collect()}


def test_any_batches_give_the_same_tables(spark, tmp_path, small):
    activities, routes, athletes, ledger = small
    want = lengths(CoverageRun(activities, routes, athletes).stats)
    assert sum(v > 0 for v in want.values()) == 2
    found = []
    # The second store takes two batches, one of them twice.
    for name, batches in (("one", ["true"]), ("parts", ["activity_id IN (1, 3)", "activity_id NOT IN (1, 3)", "activity_id IN (1, 3)"])):
        store = PairStore(spark, str(tmp_path / name), 8).create(ledger)
        for batch in batches:
            outcomes, _ = store.process(activities, routes, ledger.where(batch), NOON)
            assert outcomes.count() == ledger.where(batch).count()
        assert lengths(store.stats(routes, athletes)) == pytest.approx(want, abs=1e-9)
        assert store["processing"].read().where("processed AND processing_started_at IS NOT NULL").count() == ledger.count()
        found.append([sorted(map(str, store[t].read().collect())) for t in ("relevant_activities", "intersections", "route_sections")])
    assert found[0] == found[1]


def test_changed_route(spark, tmp_path, small):
    activities, routes, athletes, ledger = small
    old = spark.createDataFrame([("north", line(0.0, 0.05, 51.0)), ("south", line(0.0, 0.016))], schemas.ROUTES)
    assert [r.route_id for r in changed_routes(old, routes).collect()] == ["south"]
    store = PairStore(spark, str(tmp_path / "routes"), 8).create(ledger)
    store.process(activities, old, ledger, NOON)
    before = lengths(store.stats(old, athletes))
    found = reprocess_changed_routes(store, activities, old, routes, NOON).collect()
    now = lengths(CoverageRun(activities, routes, athletes).stats)
    assert [(r.route_id, r.athlete_id) for r in found] == [("south", 10)]
    assert (found[0].old_length, found[0].new_length) == pytest.approx((before[10, "south"], now[10, "south"]), abs=1e-6)
    assert found[0].new_length > found[0].old_length > 0
    assert lengths(store.stats(routes, athletes)) == pytest.approx(now, abs=1e-6)
