"""Column expressions for distances on the sphere and the WGS84 spheroid.

All functions build Spark ``Column`` expressions, so the arithmetic runs in
the JVM inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import compiled_apart

# WGS84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)

# Mean earth radius used for sphere distances, in metres.
SPHERE_RADIUS_M = 6371008.7714

DEG = math.pi / 180.0

# Conservative metres per degree, used only to pad search boxes: the
# smallest meridian degree (at the equator) and the largest parallel degree.
MIN_M_PER_DEG_LAT = 110574.0
MAX_M_PER_DEG_LON_EQ = 111320.0


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def radii(lat: Column) -> tuple[Column, Column]:
    """Meridional (M) and prime-vertical (N) radii of curvature at ``lat`` degrees."""
    s = F.sin(lat * DEG)
    w = F.sqrt(1 - WGS84_E2 * s * s)
    m = WGS84_A * (1 - WGS84_E2) / (w * w * w)
    n = WGS84_A / w
    return m, n


def spheroid_segment_m(lon1, lat1, lon2, lat2) -> Column:
    """Length in metres of a short segment on the WGS84 spheroid.

    Uses the two radii of curvature at the mid-latitude; for segments of a
    few kilometres the error is below a millimetre.
    """
    lon1, lat1, lon2, lat2 = map(_c, (lon1, lat1, lon2, lat2))
    mid = (lat1 + lat2) / 2
    m, n = radii(mid)
    dy = m * (lat2 - lat1) * DEG
    dx = n * F.cos(mid * DEG) * (lon2 - lon1) * DEG
    return F.sqrt(dx * dx + dy * dy)


def metre_scales(lat) -> tuple[Column, Column]:
    """Metres per degree of longitude and of latitude at ``lat`` (local frame)."""
    lat = _c(lat)
    m, n = radii(lat)
    return n * F.cos(lat * DEG) * DEG, m * DEG


def pt_seg_sql(px: str, py: str, x0: str, y0: str, x1: str, y1: str) -> str:
    """SQL text: planar distance from a point to a segment."""
    dx, dy = f"({x1} - {x0})", f"({y1} - {y0})"
    t = (f"least(1.0, greatest(0.0, coalesce(try_divide(({px} - {x0}) * {dx} + ({py} - {y0}) * {dy}, "
         f"{dx} * {dx} + {dy} * {dy}), 0.0)))")
    return f"hypot({px} - ({x0} + {t} * {dx}), {py} - ({y0} + {t} * {dy}))"


def orient_sql(x0: str, y0: str, x1: str, y1: str, px: str, py: str) -> str:
    return f"(({x1} - {x0}) * ({py} - {y0}) - ({y1} - {y0}) * ({px} - {x0}))"


def with_planar_segment_distance(df: DataFrame, out: str, a: tuple[str, str, str, str],
                                 b: tuple[str, str, str, str]) -> DataFrame:
    """Add ``out``: planar distance between segments ``a`` and ``b``.

    Zero when they cross; otherwise the least of the four point-to-segment
    distances (which also covers touching).  Units are those of the input.
    """
    ax0, ay0, ax1, ay1 = a
    bx0, by0, bx1, by1 = b
    o12 = f"{orient_sql(ax0, ay0, ax1, ay1, bx0, by0)} * {orient_sql(ax0, ay0, ax1, ay1, bx1, by1)}"
    o34 = f"{orient_sql(bx0, by0, bx1, by1, ax0, ay0)} * {orient_sql(bx0, by0, bx1, by1, ax1, ay1)}"
    pd = (f"least({pt_seg_sql(ax0, ay0, bx0, by0, bx1, by1)}, {pt_seg_sql(ax1, ay1, bx0, by0, bx1, by1)}, "
          f"{pt_seg_sql(bx0, by0, ax0, ay0, ax1, ay1)}, {pt_seg_sql(bx1, by1, ax0, ay0, ax1, ay1)})")
    return df.selectExpr("*", f"CASE WHEN ({o12}) < 0 AND ({o34}) < 0 THEN 0.0 ELSE {pd} END AS {out}")


def with_sphere_segment_distance(df: DataFrame, out: str, a: tuple[str, str, str, str],
                                 b: tuple[str, str, str, str],
                                 radius_m: float = SPHERE_RADIUS_M) -> DataFrame:
    """Add ``out``: shortest distance in metres between two great-circle arcs.

    ``a`` and ``b`` name the lon/lat columns of each arc's ends.  The four
    points are put in a gnomonic projection centred on the first point of
    ``b``; it maps great circles to straight lines, so the arcs become plane
    segments and crossing arcs have distance 0.  Within tens of kilometres
    of the centre the projection's scale differs from the sphere's by less
    than one part in 10^5, far below the tolerances that matter here.
    """
    cols = list(df.columns)
    d = f"{DEG!r}"
    df = df.selectExpr("*", f"sin(radians({b[1]})) AS _s0", f"cos(radians({b[1]})) AS _c0")
    exprs = []
    for k, (lon, lat) in enumerate([(a[0], a[1]), (a[2], a[3]), (b[0], b[1]), (b[2], b[3])]):
        phi, dl = f"radians({lat})", f"radians({lon} - {b[0]})"
        cos_c = f"(_s0 * sin({phi}) + _c0 * cos({phi}) * cos({dl}))"
        exprs += [f"cos({phi}) * sin({dl}) / {cos_c} AS _g{k}x",
                  f"(_c0 * sin({phi}) - _s0 * cos({phi}) * cos({dl})) / {cos_c} AS _g{k}y"]
    df = df.selectExpr("*", *exprs)
    df = with_planar_segment_distance(compiled_apart(df), "_gd", ("_g0x", "_g0y", "_g1x", "_g1y"),
                                      ("_g2x", "_g2y", "_g3x", "_g3y"))
    del d
    return df.selectExpr(*[f"`{c}`" for c in cols], f"_gd * {radius_m!r} AS {out}")
