"""From corridor pieces to route sections.

Only a piece's two ends count: each is located at the nearest route point
(planar in degrees) and the section is the route between the two positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize, where_computed
from trailcover.functions.geodesy import MAX_M_PER_DEG_LON_EQ
from trailcover.operators.grid import CELL_DEG, broadcast_if_small, join_routes, point_cells, with_segment_cells

# Two piece ends closer than this, in degrees, are the same point (a closed piece).
SAME_POINT_DEG = 1e-9
# Sections shorter than this fraction of their route are points and dropped.
MIN_SECTION_FRAC = 1e-12
# Distances are compared after rounding to this many decimals of a degree, so
# equal distances computed along different segments tie exactly.
DIST_DECIMALS = 12
# Positions along the route are rounded, so that equal ones are equal numbers.
FRAC_DECIMALS = 12
METRE_DECIMALS = 6
# A point this close to a segment's end, as a share of the segment, is at the vertex.
VERTEX_SHARE = 1e-9


def piece_endpoints(pieces: DataFrame) -> DataFrame:
    """Two rows per open piece: activity_id, route_id, piece_idx, end_idx, lon, lat.

    Closed pieces (first point equals last) and one-point pieces give none.
    """
    t = F.col("piece_track")
    first, last = F.get(t, 0), F.get(t, F.size(t) - 1)
    is_open = (F.size(t) >= 2) & ((F.abs(first["lon"] - last["lon"]) > SAME_POINT_DEG) |
                                  (F.abs(first["lat"] - last["lat"]) > SAME_POINT_DEG))
    ends = F.array(F.struct(F.lit(0).alias("end_idx"), first.alias("p")),
                   F.struct(F.lit(1).alias("end_idx"), last.alias("p")))
    return (where_computed(pieces, is_open)
                  .select("activity_id", "route_id", "piece_idx", F.explode(ends).alias("e"))
                  .select("activity_id", "route_id", "piece_idx", F.col("e.end_idx").alias("end_idx"),
                          F.col("e.p.lon").alias("lon"), F.col("e.p.lat").alias("lat")))


def _nearest(j: DataFrame, keys: list[str], within: str | None = None) -> DataFrame:
    """The nearest route point per key, of those no farther than column ``within`` if it is given."""
    t = ("least(1.0, greatest(0.0, coalesce(try_divide((lon - x0) * (x1 - x0) + (lat - y0) * (y1 - y0), "
         "(x1 - x0) * (x1 - x0) + (y1 - y0) * (y1 - y0)), 0.0)))")
    j = j.selectExpr(*keys, "lon", "lat", "x0", "y0", "x1", "y1", "seg_idx", "cum_deg0", "len_deg",
                     "cum_m0", "len_m", "total_deg", "frac0", "frac1", *([within] if within else []), f"{t} AS t")
    # At a vertex the position is the vertex's own, whichever of its two segments was nearest.
    j = j.withColumn("t", F.expr(f"CASE WHEN t < {VERTEX_SHARE} THEN 0.0 WHEN t > 1 - {VERTEX_SHARE} THEN 1.0 ELSE t END"))
    j = j.withColumn("dist", F.expr(f"round(hypot(lon - (x0 + t * (x1 - x0)), lat - (y0 + t * (y1 - y0))), {DIST_DECIMALS})"))
    if within:
        j = where_computed(j, F.col("dist") <= F.col(within))
    best = ("min(struct(dist, "
            "CASE t WHEN 0.0 THEN frac0 WHEN 1.0 THEN frac1 "
            f"ELSE coalesce(round(try_divide(cum_deg0 + t * len_deg, total_deg), {FRAC_DECIMALS}), 0.0) END AS frac, seg_idx, t, "
            f"round(cum_m0 + t * len_m, {METRE_DECIMALS}) AS m, x0 + t * (x1 - x0) AS plon, y0 + t * (y1 - y0) AS plat))")
    return j.groupBy(*keys).agg(F.expr(best).alias("b")).selectExpr(
        *keys, "b.frac AS frac", "b.seg_idx AS seg_idx", "b.t AS t", "b.m AS m", "b.plon AS plon",
        "b.plat AS plat")


def locate_points(points: DataFrame, route_segments: DataFrame, keys: list[str],
                  search_m: float = 250.0, cell_deg: float = CELL_DEG) -> DataFrame:
    """Position of each point along its route, planar in degrees.

    ``points``: keys (including route_id), lon, lat.  The nearest route point
    is searched within ``search_m`` metres first, through grid cells; a point
    with no route segment that close falls back to all segments of its
    route.  Equal distances go to the position earliest along the route.

    Returns keys + frac, seg_idx, t, m (metres along the route), plon, plat.
    """
    segs = route_segments.where(F.col("len_deg") > 0).select(
        "route_id", "seg_idx", "x0", "y0", "x1", "y1", "len_deg", "len_m", "cum_deg0", "cum_m0", "total_deg",
        "frac0", "frac1")
    # A point within search_m of the route has its nearest point in degrees
    # no farther than search_m / (metres per degree of longitude).
    pad_deg = f"({search_m!r} / ({MAX_M_PER_DEG_LON_EQ} * cos(radians(least(89.0, abs(lat) + 0.01)))))"
    pts = points.withColumn("reach", F.expr(pad_deg))
    pts = pts.withColumn("cell", F.explode(point_cells("lon", "lat", "reach", cell_deg)))
    rs = with_segment_cells(segs, "rcells", 0.0, cell_deg).withColumn("cell", F.explode_outer("rcells")).drop("rcells")
    # A segment that shares several cells with a point is met several times, which does not change the nearest.
    j = join_routes(pts, rs, ["route_id", "cell"]).where(
        "lon >= least(x0, x1) - reach AND lon <= greatest(x0, x1) + reach AND "
        "lat >= least(y0, y1) - reach AND lat <= greatest(y0, y1) + reach")
    near = materialize(_nearest(j, keys, "reach"))
    # Points with no route segment within reach take the exact fallback,
    # so the grid never decides the answer.
    missing = points.join(near.select(*keys), keys, "left_anti")
    far = _nearest(join_routes(missing, segs, ["route_id"]), keys)
    return near.unionByName(far)


def locate_piece_ends(endpoints: DataFrame, route_segments: DataFrame) -> DataFrame:
    return locate_points(endpoints, route_segments, ["activity_id", "route_id", "piece_idx", "end_idx"])


def section_bounds(located: DataFrame) -> DataFrame:
    """Lower and higher located end per piece; pieces whose ends coincide are dropped.

    Returns activity_id, route_id, piece_idx, lo, hi (structs with frac, m,
    seg_idx, plon, plat).
    """
    end = F.struct("frac", "m", "seg_idx", "plon", "plat")
    b = located.groupBy("activity_id", "route_id", "piece_idx").agg(
        F.min(end).alias("lo"), F.max(end).alias("hi"))
    return b.where(F.col("hi.frac") - F.col("lo.frac") > MIN_SECTION_FRAC)


def cut_sections(bounds: DataFrame, route_tracks: DataFrame) -> DataFrame:
    """The route line between each section's two fractions.

    ``route_tracks``: route_id, pts (lon, lat, frac per vertex).  The track
    is the interpolated first point, every route vertex strictly between the
    fractions, and the interpolated last point.
    """
    j = bounds.join(broadcast_if_small(route_tracks, 10_000), "route_id")
    lo, hi = F.col("lo"), F.col("hi")
    window = F.slice("pts", lo["seg_idx"] + 2, F.greatest(hi["seg_idx"] - lo["seg_idx"], F.lit(0)))
    inner = F.filter(window, lambda p: (p["frac"] > lo["frac"]) & (p["frac"] < hi["frac"]))
    track = F.concat(
        F.array(F.struct(lo["plon"].alias("lon"), lo["plat"].alias("lat"))),
        F.transform(inner, lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))),
        F.array(F.struct(hi["plon"].alias("lon"), hi["plat"].alias("lat"))))
    return j.select("activity_id", "route_id", "piece_idx",
                    lo["frac"].alias("start_frac"), hi["frac"].alias("end_frac"),
                    track.alias("section_track"), (hi["m"] - lo["m"]).alias("length_m"),
                    lo["m"].alias("start_m"), hi["m"].alias("end_m"))
