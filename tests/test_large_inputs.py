"""Plans that hold for large inputs: what is broadcast, how rows are dealt to tasks, what the JVM can compile."""

from contextlib import contextmanager
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from trailcover.functions.frames import spread
from trailcover.functions.tracks import explode_segments
from trailcover.operators import corridor, relevance, routes, sections

# The JVM interprets methods of more bytes.
COMPILED_BYTES = 8000


@contextmanager
def settings(spark, **values):
    """Settings by name, with _ for the dots."""
    old = {k.replace("_", "."): spark.conf.get(k.replace("_", "."), None) for k in values}
    try:
        for k, v in values.items():
            spark.conf.set(k.replace("_", "."), v)
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def broadcasts(df) -> list[str]:
    """The part of the plan below each broadcast."""
    lines, found = plan(df).splitlines(), []
    depth = lambda line: len(line) - len(line.lstrip(" :+-*|"))
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next((j for j in range(i + 1, len(lines)) if depth(lines[j]) <= depth(line)), len(lines))
            found.append("\n".join(lines[i:below]))
    return found


def test_rows_of_one_row_group_are_spread(spark, tmp_path):
    spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(str(tmp_path / "rows"))
    with settings(spark, spark_sql_files_maxPartitionBytes="100k", spark_sql_files_openCostInBytes="0"):
        rows = spark.read.parquet(str(tmp_path / "rows"))
        assert rows.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        sizes = [r["count"] for r in spread(rows, "id").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 10_000


@pytest.mark.parametrize("step", ["clip", "distance"])
def test_geometry_is_compiled(spark, step):
    point = "struct<lon: double, lat: double>"
    tracks = spark.createDataFrame([(1, [(0.0, 50.0), (0.001, 50.001)])], f"activity_id long, track array<{point}>")
    lines = spark.createDataFrame([("r", [(0.0, 50.0), (0.002, 50.001)])], f"id string, track array<{point}>")
    with settings(spark, spark_sql_adaptive_enabled="false"):
        if step == "clip":
            pairs = spark.createDataFrame([(1, "r")], "activity_id long, route_id string")
            out = corridor.corridor_candidates(explode_segments(tracks, "track", ["activity_id"]), pairs, routes.route_segments(lines))
        else:
            out = relevance.pair_min_distance(tracks, lines.withColumnRenamed("id", "route_id"), 200.0)
        debug = getattr(getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package$"), "MODULE$")
        code = debug.codegenStringSeq(out._jdf.queryExecution().executedPlan())
        sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())]
    assert 0 < min(sizes) and max(sizes) <= COMPILED_BYTES


def line(spark, columns, *rows):
    """Tracks along the 50th parallel, from their longitudes."""
    return spark.createDataFrame([(k, [(x, 50.0) for x in xs]) for k, *xs in rows], f"{columns}, track array<struct<lon: double, lat: double>>")


def test_routes_are_broadcast_under_one_long_key(spark):
    """Broadcast under text or several keys, a few rows take 64 MB."""
    tracks = explode_segments(line(spark, "activity_id long", (1, 0.0, 0.001)), "track", ["activity_id"])
    lines = routes.route_segments(line(spark, "id string", ("r", 0.0, 0.002)))
    pairs = spark.createDataFrame([(1, "r")], "activity_id long, route_id string")
    with settings(spark, spark_sql_adaptive_enabled="false"):
        found = broadcasts(corridor.corridor_candidates(tracks, pairs, lines))
    assert found and not [x for x in found if "string" in x.splitlines()[0] or x.splitlines()[0].count("input[") > 1]


def test_stretch_inside_around_many_segments_is_one_row(spark):
    tracks = explode_segments(line(spark, "activity_id long", (1, 0.001, 0.0011)), "track", ["activity_id"])
    lines = routes.route_segments(line(spark, "id string", ("r", *(i / 5000 for i in range(11)))))
    pairs = spark.createDataFrame([(1, "r")], "activity_id long, route_id string")
    assert [(r.t0, r.t1) for r in corridor.corridor_candidates(tracks, pairs, lines).collect()] == [(0.0, 1.0)]


def test_point_far_from_its_route_is_located_exactly(spark):
    """The nearest segment is in no cell around the point, though a farther one is."""
    way = [(0.0199, 50.0), (0.0199, 49.9), (-0.0002, 49.9), (-0.0002, 50.005)]
    track = spark.createDataFrame([("r", way)], "id string, track array<struct<lon: double, lat: double>>")
    point = spark.createDataFrame([("r", 0.0101, 50.005)], "route_id string, lon double, lat double")
    for lon, segment in ((0.0105, 0), (0.0095, 2)):
        found = sections.locate_points(point.withColumn("lon", F.lit(lon)), routes.route_segments(track), ["route_id"]).collect()
        assert [r.seg_idx for r in found] == [segment]
