"""Clipping activity tracks to a route's corridor and cutting them into pieces.

The corridor is the ground within ``radius_m`` of the route line, with round
ends.  Around one route segment that area is convex (a rectangle and two
discs), so an activity segment meets it in a single parameter interval,
found in closed form in a local metre frame.  The union of those intervals
along the track gives the runs of the track inside the corridor.

Runs are then cut into pieces wherever the track crosses, touches or
retraces itself, and a retraced stretch is kept only once.  Positions along
a track are written ``s = seg_idx + t`` with ``t`` in [0, 1].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailcover.functions.clipping import meetings, runs_in_corridor
from trailcover.functions.frames import compiled_apart, explode_computed, materialize
from trailcover.functions.tracks import dedupe_vertices
from trailcover.operators.grid import CELL_DEG, boxes_overlap, join_routes, with_padded_bbox, with_segment_cells
from trailcover.operators.relevance import PAD_MARGIN_M

# Of a route, the clipping of a track gets the parts near it, of so many segments each.
PART_SEGMENTS = 32
# Up to so many routes are broadcast for clipping.
MAX_ROUTES = 200


def _with_disc_interval(df: DataFrame, out: str, cx: str, cy: str, r: str) -> DataFrame:
    """Add ``out``l, ``out``h: the t-interval where |P0 + t d - C| <= r, clipped to [0, 1]."""
    cols = [f"`{c}`" for c in df.columns]
    ox, oy = f"(px - {cx})", f"(py - {cy})"
    df = df.selectExpr("*", "dx * dx + dy * dy AS _a", f"2 * (dx * {ox} + dy * {oy}) AS _b", f"{ox} * {ox} + {oy} * {oy} - {r} * {r} AS _c")
    df = df.selectExpr("*", "_b * _b - 4 * _a * _c AS _disc")
    lo = ("CASE WHEN _a = 0 THEN CASE WHEN _c <= 0 THEN 0.0 ELSE 1.0 END "
          "WHEN _disc < 0 THEN 1.0 ELSE greatest(0.0, (-_b - sqrt(_disc)) / (2 * _a)) END")
    hi = ("CASE WHEN _a = 0 THEN CASE WHEN _c <= 0 THEN 1.0 ELSE 0.0 END "
          "WHEN _disc < 0 THEN 0.0 ELSE least(1.0, (-_b + sqrt(_disc)) / (2 * _a)) END")
    return df.selectExpr(*cols, f"{lo} AS {out}l", f"{hi} AS {out}h")


def _slab_sql(alpha: str, beta: str, lo_v: str, hi_v: str) -> tuple[str, str]:
    """SQL text of the t-interval where lo_v <= alpha + beta t <= hi_v."""
    inside = f"({alpha} >= {lo_v} AND {alpha} <= {hi_v})"
    t1, t2 = f"(({lo_v} - {alpha}) / {beta})", f"(({hi_v} - {alpha}) / {beta})"
    lo = f"CASE WHEN {beta} = 0 THEN CASE WHEN {inside} THEN -1e300 ELSE 1.0 END ELSE least({t1}, {t2}) END"
    hi = f"CASE WHEN {beta} = 0 THEN CASE WHEN {inside} THEN 1e300 ELSE 0.0 END ELSE greatest({t1}, {t2}) END"
    return lo, hi


def with_capsule_interval(df: DataFrame, r: float) -> DataFrame:
    """Add t0, t1: where P0 + t d (t in [0, 1]) lies within ``r`` of segment (0,0)-(bx,by).

    Needs columns px, py, dx, dy, bx, by in metres.  The interval is empty
    when t0 > t1.  The three convex parts (two end discs and the rectangle)
    are computed first and combined in the last projection, so every part
    is evaluated once.
    """
    cols = [f"`{c}`" for c in df.columns]
    rr = repr(float(r))
    df = _with_disc_interval(df, "_d0", "0.0", "0.0", rr)
    df = compiled_apart(_with_disc_interval(df, "_d1", "bx", "by", rr))
    df = df.selectExpr("*", "sqrt(bx * bx + by * by) AS _len")
    df = df.selectExpr("*", "try_divide(bx, _len) AS _ux", "try_divide(by, _len) AS _uy")
    s_lo, s_hi = _slab_sql("(px * _ux + py * _uy)", "(dx * _ux + dy * _uy)", "0.0", "_len")
    w_lo, w_hi = _slab_sql("(px * _uy - py * _ux)", "(dx * _uy - dy * _ux)", f"-{rr}", rr)
    df = df.selectExpr(
        *cols, "_d0l", "_d0h", "_d1l", "_d1h",
        f"CASE WHEN _len > 0 THEN greatest({s_lo}, {w_lo}, 0.0) ELSE 1.0 END AS _rl",
        f"CASE WHEN _len > 0 THEN least({s_hi}, {w_hi}, 1.0) ELSE 0.0 END AS _rh")
    df = compiled_apart(df)
    parts = [("_d0l", "_d0h"), ("_d1l", "_d1h"), ("_rl", "_rh")]
    lo = "least(" + ", ".join(f"CASE WHEN {l} <= {h} THEN {l} ELSE 1e300 END" for l, h in parts) + ")"
    hi = "greatest(" + ", ".join(f"CASE WHEN {l} <= {h} THEN {h} ELSE -1e300 END" for l, h in parts) + ")"
    return df.selectExpr(*cols, f"{lo} AS t0", f"{hi} AS t1")


def merge_touching(df: DataFrame, keys: list[str], lo: str, hi: str, position=lambda end: end) -> DataFrame:
    """Union of closed intervals per key: maximal disjoint [lo, hi] rows.

    Overlapping or touching intervals merge.  A running maximum of ``hi``
    over the preceding rows (ordered by ``lo``) marks where a new interval
    starts; a running sum of those marks numbers the merged intervals.  Where
    ends are structs, ``position`` picks the field that tells whether they touch.
    """
    w = Window.partitionBy(*keys).orderBy(lo, hi)
    prev_hi = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = df.withColumn("_new", F.when(prev_hi.isNull() | (position(F.col(lo)) > position(prev_hi)), 1).otherwise(0))
    grouped = starts.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_grp").agg(F.min(lo).alias(lo), F.max(hi).alias(hi)).drop("_grp")


def corridor_candidates(activity_segments: DataFrame, pairs: DataFrame, route_segments: DataFrame,
                        radius_m: float = 200.0, cell_deg: float = CELL_DEG) -> DataFrame:
    """Non-empty inside intervals of activity segments against route segments.

    ``activity_segments``: activity_id, seg_idx, x0, y0, x1, y1.
    ``pairs``: activity_id, route_id to clip.
    Returns activity_id, route_id, seg_idx, t0, t1; of the intervals of an
    activity segment that begin at the same place only the longest is kept, as
    most of a track in a corridor is inside around several route segments at once.
    """
    a = activity_segments.join(pairs.select("activity_id", "route_id"), "activity_id")
    a = with_padded_bbox(with_segment_cells(a, "cells", 0.0, cell_deg), "a", 0.0)
    a = a.select("activity_id", "route_id", "seg_idx", "x0", "y0", "x1", "y1",
                 "axlo", "axhi", "aylo", "ayhi", F.explode_outer("cells").alias("cell"))
    r = route_segments.where(F.col("len_m") > 0)
    r = with_segment_cells(r, "rcells", radius_m + PAD_MARGIN_M, cell_deg)
    r = with_padded_bbox(r, "r", radius_m + PAD_MARGIN_M)
    r = r.select("route_id", F.col("x0").alias("rx0"), F.col("y0").alias("ry0"),
                 F.col("x1").alias("rx1"), F.col("y1").alias("ry1"), "kx", "ky",
                 "rxlo", "rxhi", "rylo", "ryhi", F.explode_outer("rcells").alias("cell"))
    # Segments that share several cells meet several times, with the same interval.
    j = join_routes(a, r, ["route_id", "cell"]).where(boxes_overlap("a", "r"))
    j = j.selectExpr("activity_id", "route_id", "seg_idx",
                     "(x0 - rx0) * kx AS px", "(y0 - ry0) * ky AS py",
                     "(x1 - x0) * kx AS dx", "(y1 - y0) * ky AS dy",
                     "(rx1 - rx0) * kx AS bx", "(ry1 - ry0) * ky AS by")
    j = with_capsule_interval(compiled_apart(j), radius_m)
    j = compiled_apart(j.select("activity_id", "route_id", "seg_idx", "t0", "t1"))
    return j.groupBy("activity_id", "route_id", "seg_idx", "t0").agg(F.max("t1").alias("t1")).where("t0 <= t1")


def corridor_runs(candidates: DataFrame) -> DataFrame:
    """Maximal stretches of each track inside its route's corridor.

    Returns activity_id, route_id, s0, s1 (positions along the track).
    Intervals meet at segment ends (``t = 1`` of one segment and ``t = 0`` of
    the next have the same position), so touching intervals merge.
    """
    per_seg = candidates.select("activity_id", "route_id",
                                (F.col("seg_idx") + F.col("t0")).alias("s0"),
                                (F.col("seg_idx") + F.col("t1")).alias("s1"))
    return merge_touching(per_seg, ["activity_id", "route_id"], "s0", "s1")


def route_parts(route_segments: DataFrame, radius_m: float) -> DataFrame:
    """route_id and parts: successive route segments in lists, each with the box around their corridor."""
    r = with_padded_bbox(route_segments.where(F.col("len_m") > 0), "", radius_m + PAD_MARGIN_M)
    parts = r.groupBy("route_id", F.floor(F.col("seg_idx") / PART_SEGMENTS).alias("part")).agg(
        F.collect_list(F.struct("x0", "y0", "x1", "y1", "kx", "ky")).alias("segments"),
        F.min("xlo").alias("rxlo"), F.max("xhi").alias("rxhi"), F.min("ylo").alias("rylo"), F.max("yhi").alias("ryhi"))
    return parts.groupBy("route_id").agg(F.collect_list(F.struct("segments", "rxlo", "rxhi", "rylo", "ryhi")).alias("parts"))


def track_runs(tracks: DataFrame, pairs: DataFrame, route_segments: DataFrame, radius_m: float = 200.0) -> DataFrame:
    """Maximal stretches of each track inside its route's corridor.

    ``tracks``: activity_id, track without repeated vertices.  ``pairs``:
    activity_id, route_id to clip.  A track meets its route once, with the parts
    whose corridor its box touches.  Returns what ``corridor_runs`` returns.
    """
    a = tracks.selectExpr("activity_id", "track", "array_min(track.lon) AS axlo", "array_max(track.lon) AS axhi",
                          "array_min(track.lat) AS aylo", "array_max(track.lat) AS ayhi")
    # Compiled apart, the boxes are computed per track and not again for every route and part.
    a = compiled_apart(a).join(pairs.select("activity_id", "route_id"), "activity_id")
    near = F.expr("flatten(transform(filter(parts, r -> axlo <= r.rxhi AND r.rxlo <= axhi AND aylo <= r.ryhi AND r.rylo <= ayhi), r -> r.segments))")
    j = join_routes(a, route_parts(route_segments, radius_m), ["route_id"], MAX_ROUTES).select("activity_id", "route_id", "track", near.alias("segments"))
    runs = explode_computed(j, runs_in_corridor(radius_m)("track", "segments"), "run", [F.col("activity_id"), F.col("route_id")])
    return merge_touching(runs.select("activity_id", "route_id", "run.*"), ["activity_id", "route_id"], "s0", "s1")


def track_nodes(tracks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each track crosses, touches or retraces itself.

    ``tracks``: activity_id and meets, as ``meetings`` returns it.  Returns (nodes,
    removed): nodes has activity_id, s for every point where a piece must end,
    unless it lies inside a removed stretch; removed has activity_id, r0, r1 for
    stretches that retrace earlier ground and are dropped.
    """
    nodes = tracks.select("activity_id", F.explode("meets.nodes").alias("s"))
    removed = tracks.select("activity_id", F.inline("meets.removed"))
    return nodes, merge_touching(removed, ["activity_id"], "r0", "r1")


def self_nodes(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``track_nodes`` of tracks given as rows: activity_id, seg_idx, x0, y0, x1, y1 of all their segments."""
    s = segments.groupBy("activity_id").agg(F.sort_array(F.collect_list(F.struct("seg_idx", "x0", "y0", "x1", "y1"))).alias("s"))
    track = F.expr("concat(transform(s, p -> struct(p.x0 AS lon, p.y0 AS lat)), array(struct(element_at(s, -1).x1 AS lon, element_at(s, -1).y1 AS lat)))")
    return track_nodes(materialize(s.select("activity_id", meetings(track).alias("meets"))))


def cut_pieces(runs: DataFrame, nodes: DataFrame, removed: DataFrame) -> DataFrame:
    """Pieces of each run: cut at nodes, with retraced stretches removed.

    Works as a sweep over breakpoints along each (activity, route) track:
    run ends and removed-stretch ends change two counters, nodes only
    add breakpoints.  Each stretch between consecutive breakpoints that is
    inside a run and outside every removed stretch is one piece.  A run of
    zero length that is not removed is a piece of one point.

    Returns activity_id, route_id, piece_idx, a, b (positions along the track).
    """
    pairs = runs.select("activity_id", "route_id").distinct()
    keys = ["activity_id", "route_id"]
    ev_runs = runs.select(*keys, F.col("s0").alias("s"), F.lit(1).alias("dr"), F.lit(0).alias("dx")).unionByName(
        runs.select(*keys, F.col("s1").alias("s"), F.lit(-1).alias("dr"), F.lit(0).alias("dx")))
    rem = removed.join(pairs, "activity_id")
    ev_rem = rem.select(*keys, F.col("r0").alias("s"), F.lit(0).alias("dr"), F.lit(1).alias("dx")).unionByName(
        rem.select(*keys, F.col("r1").alias("s"), F.lit(0).alias("dr"), F.lit(-1).alias("dx")))
    ev_nodes = nodes.join(pairs, "activity_id").select(*keys, "s", F.lit(0).alias("dr"), F.lit(0).alias("dx"))
    ev = (ev_runs.unionByName(ev_rem).unionByName(ev_nodes)
                 .groupBy(*keys, "s").agg(F.sum("dr").alias("dr"), F.sum("dx").alias("dx")))
    w = Window.partitionBy(*keys).orderBy("s")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    ev = (ev.withColumn("in_run", F.sum("dr").over(upto))
            .withColumn("in_rem", F.sum("dx").over(upto))
            .withColumn("b", F.lead("s").over(w)))
    spans = ev.where((F.col("in_run") > 0) & (F.col("in_rem") == 0) & F.col("b").isNotNull() &
                     (F.col("b") > F.col("s"))).select(*keys, F.col("s").alias("a"), "b")
    # Zero-length runs: single points of contact, unless retraced.
    points = runs.where(F.col("s0") == F.col("s1")).select(*keys, F.col("s0").alias("a"), F.col("s1").alias("b"))
    covered = points.join(rem, keys).where((F.col("a") >= F.col("r0")) & (F.col("a") <= F.col("r1"))) \
                    .select(*keys, "a", "b")
    points = points.join(covered, keys + ["a", "b"], "left_anti")
    pieces = spans.unionByName(points)
    w2 = Window.partitionBy(*keys).orderBy("a", "b")
    return pieces.withColumn("piece_idx", (F.row_number().over(w2) - 1).cast("int"))


def point_at(track: Column, s: Column) -> Column:
    """Point at position ``s`` (segment index + fraction) along a track."""
    k = F.least(F.floor(s).cast("int"), F.size(track) - 2)
    t = s - k
    a, b = F.get(track, k), F.get(track, k + 1)
    return F.struct((a["lon"] + (b["lon"] - a["lon"]) * t).alias("lon"),
                    (a["lat"] + (b["lat"] - a["lat"]) * t).alias("lat"))


def piece_tracks(pieces: DataFrame, tracks: DataFrame) -> DataFrame:
    """Attach the points of each piece.

    ``tracks``: activity_id, track (deduplicated vertices).  A piece from
    position a to b holds the point at a, every vertex strictly between,
    and the point at b; a piece of zero length holds one point.
    """
    j = pieces.join(tracks, "activity_id")
    t, a, b = F.col("track"), F.col("a"), F.col("b")
    first_v = F.floor(a).cast("int") + 1
    last_v = F.ceil(b).cast("int") - 1
    inner = F.slice(t, first_v + 1, F.greatest(last_v - first_v + 1, F.lit(0)))
    pts = F.when(a == b, F.array(point_at(t, a))).otherwise(
        F.concat(F.array(point_at(t, a)), inner, F.array(point_at(t, b))))
    return j.select("activity_id", "route_id", "piece_idx", "a", "b", pts.alias("piece_track"))


def dedup_tracks(activities: DataFrame) -> DataFrame:
    """activity_id, athlete_id, track with repeated consecutive vertices removed."""
    return activities.where(F.col("summary_track").isNotNull()).select(
        F.col("id").alias("activity_id"), "athlete_id",
        dedupe_vertices(F.col("summary_track")).alias("track"))


def corridor_pieces(activities: DataFrame, route_segments: DataFrame, pairs: DataFrame,
                    radius_m: float = 200.0) -> DataFrame:
    """Pieces of each relevant pair's full track inside the route corridor.

    ``pairs``: activity_id, route_id (the relevant pairs).
    Returns activity_id, route_id, piece_idx, a, b, piece_track.
    """
    tracks = compiled_apart(dedup_tracks(activities.join(
        pairs.select(F.col("activity_id").alias("id")).distinct(), "id", "left_semi")))
    tracks = materialize(tracks.select("activity_id", "track", meetings("track").alias("meets")))
    runs = materialize(track_runs(tracks, pairs, route_segments, radius_m))
    nodes, removed = track_nodes(tracks)
    pieces = cut_pieces(runs, nodes, materialize(removed))
    return piece_tracks(pieces, tracks.select("activity_id", "track"))
