"""What a website draws: each athlete's covered and remaining stretches of a route as map lines."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcover.functions.frames import SPREAD, materialize
from trailcover.operators.grid import broadcast_if_small
from trailcover.plans import analytics, jobs
from trailcover.plans.coverage import CoverageRun
from trailcover.sources.partitioned import PARTITIONS, PartitionedTable
from trailcover.streaming.state import new_job_folder

KEY = ["athlete_id", "route_id"]


def vertices_up_to(points: Column, frac: Column) -> Column:
    """How many vertices of a route lie at or before ``frac``, found by halving instead of reading all."""
    reached = lambda n: (n <= F.size(points)) & (F.get(points, n - 1)["frac"] <= frac)
    steps = F.transform(F.sequence(F.floor(F.log2(F.size(points))).cast("int"), F.lit(0), F.lit(-1)), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(reached(n + step), n + step).otherwise(n))


def route_line(points: Column, start: Column, end: Column, before: Column, until: Column) -> Column:
    """[lon, lat] of the route between two fractions.

    ``points`` has lon, lat, frac and place, the rounded [lon, lat], of every vertex in order; ``before`` and ``until`` are ``vertices_up_to`` the two fractions.
    """
    def at(frac, passed):
        a, b = F.get(points, passed - 1), F.get(points, passed)
        share = F.coalesce((frac - a["frac"]) / (b["frac"] - a["frac"]), F.lit(0.0))
        between = lambda c: F.round(a[c] + share * (F.coalesce(b[c], a[c]) - a[c]), 5)
        return F.array(between("lon"), between("lat"))

    inner = F.filter(F.slice(points, before + 1, until - before), lambda p: p["frac"] < end)
    return F.concat(F.array(at(start, before)), F.transform(inner, lambda p: p["place"]), F.array(at(end, until)))


def coverage_maps(run: CoverageRun) -> DataFrame:
    """One GeoJSON MultiLineString per athlete, route and status, for all keys with some coverage.

    status is 'covered' or 'open'; a route that is covered whole has no open
    row.  ``lines`` counts the stretches, which are in route order.
    """
    stretch = [*KEY, "status", "start_frac", "end_frac", "length_m"]
    covered = run.merged.withColumns({"status": F.lit("covered"), "length_m": F.lit(0.0)}).select(*stretch)
    left = analytics.uncovered_stretches(run).withColumn("status", F.lit("open")).select(*stretch)
    maps = covered.unionByName(left).groupBy(*KEY, "status").agg(
        F.sort_array(F.collect_list(F.struct("start_frac", "end_frac"))).alias("all"), F.sum("length_m").alias("open_m"))
    # Ground that a route passes twice counts once, so covered metres are not the sum over stretches.
    metres = F.when(F.col("status") == "open", F.col("open_m")).otherwise(F.coalesce("covered_length", F.lit(0.0)))
    maps = maps.join(run.covered.select(*KEY, "covered_length"), KEY, "left").select(*KEY, "status", "all", metres.alias("length_m"))
    # Lines are drawn last, as they are far larger than the fractions that they are drawn from.  So few
    # bytes would be left to few tasks; they are dealt to all cores.
    maps = maps.repartition(SPREAD * max(maps.sparkSession.sparkContext.defaultParallelism, 1), *KEY, "status")
    place = lambda p: F.array(F.round(p["lon"], 5), F.round(p["lat"], 5)).alias("place")
    points = F.transform("pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"), p["frac"].alias("frac"), place(p)))
    maps = maps.join(broadcast_if_small(materialize(run.route_tracks.select("route_id", points.alias("pts"))), 10_000), "route_id")
    ends = F.transform("all", lambda s: F.struct(
        s["start_frac"].alias("start"), s["end_frac"].alias("end"),
        vertices_up_to(F.col("pts"), s["start_frac"]).alias("before"), vertices_up_to(F.col("pts"), s["end_frac"]).alias("until")))
    lines = F.transform(ends, lambda s: route_line(F.col("pts"), s["start"], s["end"], s["before"], s["until"]))
    geometry = F.to_json(F.struct(F.lit("MultiLineString").alias("type"), lines.alias("coordinates")))
    return maps.select(*KEY, "status", F.size("all").alias("lines"), "length_m", geometry.alias("geometry"))


def store_maps(maps: DataFrame, folder: str, partitions: int = PARTITIONS) -> PartitionedTable:
    """Store maps so that ``matching`` reads one athlete's without the others' partitions."""
    table = PartitionedTable(maps.sparkSession, folder, maps.schema, ["athlete_id"], partitions)
    table.create(maps)
    return table


def export_coverage_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the maps of a data folder to a new folder under the checkpoint folder."""
    maps = coverage_maps(jobs.coverage_run(spark, data_dir))
    return store_maps(maps, os.path.join(new_job_folder(spark, "maps"), "coverage_maps")).read()
