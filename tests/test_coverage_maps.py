"""Map lines of covered and open stretches."""

import json

import pytest
from pyspark.sql import functions as F

from trailcover import schemas
from trailcover.plans.coverage import CoverageRun
from trailcover.plans.coverage_maps import coverage_maps, store_maps, vertices_up_to


def test_maps_make_up_the_route(spark, tmp_path):
    line = lambda first, last, lat: [(round(first + 0.002 * i, 5), lat) for i in range(round((last - first) / 0.002) + 1)]
    route = line(0.0, 0.05, 50.0)
    acts = [(1, 10, line(0.011, 0.021, 50.0)), (2, 10, line(0.031, 0.041, 50.0)), (3, 20, line(-0.002, 0.052, 50.0)), (4, 30, None)]
    activities = spark.createDataFrame(acts, f"id long, athlete_id long, summary_track {schemas.TRACK.simpleString()}")
    athletes = spark.createDataFrame([(10,), (20,), (30,)], "id long")
    run = CoverageRun(activities, spark.createDataFrame([("r", route)], schemas.ROUTES), athletes)
    table = store_maps(coverage_maps(run), str(tmp_path / "maps"))
    maps = {(r.athlete_id, r.status): r for r in table.read().collect()}
    assert {k: r.lines for k, r in maps.items()} == {(10, "covered"): 2, (10, "open"): 3, (20, "covered"): 1}

    shapes = {k: json.loads(r.geometry) for k, r in maps.items()}
    assert {s["type"] for s in shapes.values()} == {"MultiLineString"}
    assert shapes[20, "covered"]["coordinates"] == [[list(p) for p in route]]
    covered, left = shapes[10, "covered"]["coordinates"], shapes[10, "open"]["coordinates"]
    assert [[part[0][0], part[-1][0]] for part in covered] == [pytest.approx(x, abs=2e-5) for x in ([0.011, 0.021], [0.031, 0.041])]
    joined = [p for part in (left[0], covered[0], left[1], covered[1], left[2]) for p in part]
    assert joined == sorted(joined) and {tuple(p) for p in joined} >= set(route)
    whole = maps[20, "covered"].length_m
    assert maps[10, "covered"].length_m + maps[10, "open"].length_m == pytest.approx(whole, abs=0.01)

    one = table.matching(spark.createDataFrame([(20,)], "athlete_id long")).collect()
    assert [r.athlete_id for r in one] == [20]


def test_vertices_are_counted_up_to_any_fraction(spark):
    fracs = [0.0, 0.1, 0.1, 0.4, 0.75, 1.0]
    asked = [0.0, 0.05, 0.1, 0.4, 0.5, 0.75, 0.99, 1.0]
    for n in range(1, len(fracs) + 1):
        rows = spark.createDataFrame([([(f,) for f in fracs[:n]], a) for a in asked], "pts array<struct<frac double>>, asked double")
        found = rows.select("asked", vertices_up_to(F.col("pts"), F.col("asked"))).collect()
        assert dict(tuple(r) for r in found) == {a: sum(f <= a for f in fracs[:n]) for a in asked}
