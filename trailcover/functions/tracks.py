"""Column expressions over tracks (arrays of lon/lat points)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import where_computed
from trailcover.functions.geodesy import spheroid_segment_m

# Coordinates of the input lie on a 1e-5 degree grid; integer coordinates in
# these units make the self-intersection tests exact.
GRID_UNITS_PER_DEG = 100000


def dedupe_sql(track: str) -> str:
    """SQL text: the track without vertices equal to the one before them."""
    return f"filter({track}, (p, i) -> i = 0 OR p != get({track}, i - 1))"


def dedupe_vertices(track: Column) -> Column:
    """Drop vertices equal to the one before them; NULL stays NULL."""
    return F.filter(track, lambda p, i: (i == 0) | (p != F.get(track, i - 1)))


def explode_segments(df: DataFrame, track_col: str, keep: list[str],
                     dedupe: bool = True) -> DataFrame:
    """One row per segment of each track: ``keep`` + seg_idx, x0, y0, x1, y1.

    Tracks with fewer than two points give no rows.  With ``dedupe`` the
    repeated consecutive vertices are removed first, so no segment has zero
    length and ``seg_idx`` counts segments of the deduplicated track.
    """
    keep_sql = [f"`{c}`" for c in keep]
    t = dedupe_sql(f"`{track_col}`") if dedupe else f"`{track_col}`"
    df = where_computed(df.selectExpr(*keep_sql, f"{t} AS _t"), F.expr("size(_t) >= 2"))
    df = df.selectExpr(*keep_sql, "slice(_t, 1, size(_t) - 1) AS a", "slice(_t, 2, size(_t) - 1) AS b")
    return (df.selectExpr(*keep_sql, "posexplode(arrays_zip(a, b)) AS (seg_idx, s)")
              .selectExpr(*keep_sql, "seg_idx", "s.a.lon AS x0", "s.a.lat AS y0",
                          "s.b.lon AS x1", "s.b.lat AS y1"))


def track_length_m(track: Column) -> Column:
    """WGS84 length of a track in metres, summed over consecutive points.

    NULL for a NULL track and 0 for a single point.
    """
    n = F.size(track)
    return F.when(track.isNull(), F.lit(None).cast("double")).otherwise(
        F.aggregate(
            F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
            F.lit(0.0),
            lambda acc, i: acc + F.when(
                i < n,
                spheroid_segment_m(F.get(track, i - 1)["lon"], F.get(track, i - 1)["lat"],
                                   F.get(track, i)["lon"], F.get(track, i)["lat"]),
            ).otherwise(F.lit(0.0))))


def track_length_deg(track: Column) -> Column:
    """Planar length in degrees, lon as x and lat as y."""
    n = F.size(track)
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(
            i < n,
            F.hypot(F.get(track, i)["lon"] - F.get(track, i - 1)["lon"],
                    F.get(track, i)["lat"] - F.get(track, i - 1)["lat"]),
        ).otherwise(F.lit(0.0)))


