"""Ground that a route runs over twice, on a made-up route that turns back on itself."""

from pyspark.sql import functions as F

from trailcover import schemas
from trailcover.operators import coverage, routes


def test_sections_move_to_the_first_pass(spark):
    # Out along two edges, back along the second, then on.
    line = [(0.0, 50.0), (0.01, 50.0), (0.02, 50.0), (0.01, 50.0), (0.01, 50.01)]
    table = spark.createDataFrame([("r", [{"lon": x, "lat": y} for x, y in line])], f"id string, track {schemas.TRACK.simpleString()}")
    segments = routes.route_segments(table)
    at = {r.seg_idx: r for r in segments.collect()}
    first, back = at[1], at[2]
    half = lambda e: ((e.frac0 + e.frac1) / 2, e.cum_m0 + e.len_m / 2)
    ends = {"first half": ((first.frac0, first.cum_m0), half(first)), "back": (half(back), (back.frac1, back.cum_m0 + back.len_m)),
            "all": ((0.0, 0.0), (1.0, at[3].cum_m0 + at[3].len_m))}
    rows = [(k, "r", a[0], b[0], a[1], b[1]) for k, (a, b) in ends.items()]
    sections = spark.createDataFrame(rows, "name string, route_id string, start_frac double, end_frac double, start_m double, end_m double")
    found = coverage.ground_once(sections, segments).groupBy("name").agg(
        F.min("start_frac").alias("a"), F.max("end_frac").alias("b"), F.sum(F.col("end_m") - F.col("start_m")).alias("m")).collect()
    found = {r[0]: r for r in found}
    # The way back ends where the first pass began, so both cover the same half of the edge.
    for name in ("first half", "back"):
        assert abs(found[name].a - first.frac0) < 1e-9 and abs(found[name].b - half(first)[0]) < 1e-9
        assert abs(found[name].m - first.len_m / 2) < 1e-5
    assert abs(found["all"].m - ends["all"][1][1]) < 1e-5
