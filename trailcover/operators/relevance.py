"""Distance join between activity lines and routes on a sphere.

A bare distance predicate would plan as a nested loop.  Instead both lines
are exploded to segments, keyed by grid cell (the route side padded by the
search radius) and equi-joined on (route, cell); the exact arc-to-arc
distance is then computed only for segment pairs that share a cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import compiled_apart
from trailcover.functions.geodesy import with_sphere_segment_distance
from trailcover.functions.simplify import simplify_col
from trailcover.functions.tracks import explode_segments
from trailcover.operators.grid import (CELL_DEG, boxes_overlap, broadcast_if_small,
                                       with_padded_bbox, with_segment_cells)

# Extra padding of search boxes, in metres, to absorb the difference between
# straight lines in degrees and great-circle arcs.
PAD_MARGIN_M = 25.0


def pair_min_distance(activity_lines: DataFrame, route_lines: DataFrame, within_m: float,
                      cell_deg: float = CELL_DEG) -> DataFrame:
    """Shortest sphere distance for every (activity, route) within ``within_m``.

    ``activity_lines``: activity_id, track.  ``route_lines``: route_id, track.
    Returns activity_id, route_id, min_m for pairs whose lines come within
    ``within_m`` metres; farther pairs have no row.
    """
    a = explode_segments(activity_lines, "track", ["activity_id"])
    a = with_padded_bbox(with_segment_cells(a, "cells", 0.0, cell_deg), "a", 0.0)
    r = explode_segments(route_lines, "track", ["route_id"])
    r = with_segment_cells(r, "rcells", within_m + PAD_MARGIN_M, cell_deg)
    r = with_padded_bbox(r, "r", within_m + PAD_MARGIN_M)
    r = r.select("route_id", F.col("x0").alias("rx0"), F.col("y0").alias("ry0"),
                 F.col("x1").alias("rx1"), F.col("y1").alias("ry1"),
                 "rxlo", "rxhi", "rylo", "ryhi", F.explode_outer("rcells").alias("rcell"))
    a = a.select("activity_id", "x0", "y0", "x1", "y1", "axlo", "axhi", "aylo", "ayhi",
                 F.explode_outer("cells").alias("cell"))
    rb = broadcast_if_small(r)
    # Cheap box test first.  Segments that share several cells meet several times, at the same distance.
    cond = (a["cell"] == rb["rcell"]) & boxes_overlap("a", "r")
    j = a.join(rb, cond)
    j = j.select("activity_id", "route_id", "x0", "y0", "x1", "y1", "rx0", "ry0", "rx1", "ry1")
    j = with_sphere_segment_distance(compiled_apart(j), "d", ("x0", "y0", "x1", "y1"), ("rx0", "ry0", "rx1", "ry1"))
    # Aggregate first and filter the minimum, so the distance expression is
    # not copied into a pushed-down filter.
    return (j.groupBy("activity_id", "route_id").agg(F.min("d").alias("min_m"))
             .where(F.col("min_m") <= within_m))


def simplified_lines(df: DataFrame, id_col: str, track_col: str, out_id: str,
                     tolerance_deg: float) -> DataFrame:
    return df.where(F.col(track_col).isNotNull()).select(
        F.col(id_col).alias(out_id), simplify_col(track_col, tolerance_deg).alias("track"))


def all_pairs(activities: DataFrame, routes: DataFrame) -> DataFrame:
    """Every activity with a track paired with every route (ids only).

    The route side is the small, fixed dimension; it is broadcast after its
    size is checked, so this is a bounded fan-out of each activity row.
    """
    acts = activities.where(F.col("summary_track").isNotNull()).select(F.col("id").alias("activity_id"))
    rids = broadcast_if_small(routes.select(F.col("id").alias("route_id")))
    return acts.crossJoin(rids)


def route_relevance(activities: DataFrame, routes: DataFrame, radius_m: float = 200.0,
                    tolerance_deg: float = 0.001) -> DataFrame:
    """activity_id, route_id, relevant for every activity with a track and every route.

    A pair is relevant when the two lines, each Douglas-Peucker simplified
    at ``tolerance_deg``, come within ``radius_m`` on a sphere.  The test is
    deliberately lossy: a truly near pair can be marked false.  A line that
    simplifies to fewer than two distinct points is never relevant.
    """
    near = relevant_pairs(activities, routes, radius_m, tolerance_deg)
    return (all_pairs(activities, routes)
            .join(near.withColumn("relevant", F.lit(True)), ["activity_id", "route_id"], "left")
            .select("activity_id", "route_id", F.coalesce("relevant", F.lit(False)).alias("relevant")))


def relevant_pairs(activities: DataFrame, routes: DataFrame, radius_m: float = 200.0,
                   tolerance_deg: float = 0.001) -> DataFrame:
    """Only the relevant (activity_id, route_id) pairs."""
    acts = simplified_lines(activities, "id", "summary_track", "activity_id", tolerance_deg)
    rts = simplified_lines(routes, "id", "track", "route_id", tolerance_deg)
    return pair_min_distance(acts, rts, radius_m).select("activity_id", "route_id")


def relevance_exact_vs_simplified(activities: DataFrame, routes: DataFrame, radius_m: float = 200.0,
                                  tolerance_deg: float = 0.001) -> DataFrame:
    """Pairs whose verdict flips when both lines are simplified first.

    Simplifying moves each line by at most the tolerance (about 111 m per
    1e-3 degree), so whenever one distance is within the radius the other
    is within radius + 2 * 112 m; searching that far gives both exactly.
    """
    reach = radius_m + 2 * tolerance_deg * 112000.0 + 5.0
    full = activities.where(F.col("summary_track").isNotNull()).select(
        F.col("id").alias("activity_id"), F.col("summary_track").alias("track"))
    rfull = routes.select(F.col("id").alias("route_id"), "track")
    exact = pair_min_distance(full, rfull, reach).withColumnRenamed("min_m", "exact_m")
    simp = pair_min_distance(
        simplified_lines(activities, "id", "summary_track", "activity_id", tolerance_deg),
        simplified_lines(routes, "id", "track", "route_id", tolerance_deg), reach
    ).withColumnRenamed("min_m", "simplified_m")
    both = exact.join(simp, ["activity_id", "route_id"], "full")
    e_in = F.coalesce(F.col("exact_m") <= radius_m, F.lit(False))
    s_in = F.coalesce(F.col("simplified_m") <= radius_m, F.lit(False))
    return (both.where(e_in != s_in)
                .select("activity_id", "route_id", "exact_m", "simplified_m", e_in.alias("lost")))
