"""Route preparation: vertices with cumulative lengths, segments, totals.

Each route is prepared once and reused by every join, instead of per pair.
Routes are few and do not grow with the activity history, so windows
partitioned by route are bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcover.functions.geodesy import metre_scales, spheroid_segment_m


# Plain SQL (DuckDB) restating route_lengths with the same segment formula.
ROUTE_LENGTHS_SQL = """
WITH s AS (
  SELECT id AS route_id, len(track) AS n_points, track[i] AS a, track[i + 1] AS b
  FROM routes, range(1, len(track)) t(i)
), m AS (
  SELECT route_id, n_points, a, b, radians((a.lat + b.lat) / 2) AS phi,
         sqrt(1 - 0.0066943799901413165 * sin(radians((a.lat + b.lat) / 2)) ^ 2) AS w
  FROM s
)
SELECT route_id, any_value(n_points)::INTEGER AS n_points,
       sum(sqrt((6378137.0 * (1 - 0.0066943799901413165) / w ^ 3 * radians(b.lat - a.lat)) ^ 2
              + (6378137.0 / w * cos(phi) * radians(b.lon - a.lon)) ^ 2)) AS length_m,
       sum(sqrt((b.lon - a.lon) ^ 2 + (b.lat - a.lat) ^ 2)) AS length_deg
FROM m GROUP BY route_id
"""


def route_vertices(routes: DataFrame) -> DataFrame:
    """One row per route vertex with cumulative metres, degrees and fraction.

    Columns: route_id, vertex_idx, lon, lat, cum_m, cum_deg, frac.
    Repeated vertices add nothing; ground the route repeats counts each time.
    """
    v = routes.select(F.col("id").alias("route_id"),
                      F.posexplode("track").alias("vertex_idx", "p"))
    v = v.select("route_id", F.col("vertex_idx").cast("int").alias("vertex_idx"),
                 F.col("p.lon").alias("lon"), F.col("p.lat").alias("lat"))
    w = Window.partitionBy("route_id").orderBy("vertex_idx")
    prev_lon, prev_lat = F.lag("lon").over(w), F.lag("lat").over(w)
    v = (v.withColumn("step_m", F.coalesce(spheroid_segment_m(prev_lon, prev_lat, F.col("lon"), F.col("lat")), F.lit(0.0)))
          .withColumn("step_deg", F.coalesce(F.hypot(F.col("lon") - prev_lon, F.col("lat") - prev_lat), F.lit(0.0))))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("route_id")
    v = (v.withColumn("cum_m", F.sum("step_m").over(run))
          .withColumn("cum_deg", F.sum("step_deg").over(run)))
    v = v.withColumn("total_deg", F.max("cum_deg").over(whole))
    return v.select("route_id", "vertex_idx", "lon", "lat", "cum_m", "cum_deg",
                    F.coalesce(F.try_divide("cum_deg", "total_deg"), F.lit(0.0)).alias("frac"))


def route_lengths(routes: DataFrame) -> DataFrame:
    """route_id, n_points, length_m (WGS84), length_deg (planar degrees)."""
    v = route_vertices(routes)
    return v.groupBy("route_id").agg(
        F.count("*").cast("int").alias("n_points"),
        F.max("cum_m").alias("length_m"),
        F.max("cum_deg").alias("length_deg"))


def route_segments(routes: DataFrame) -> DataFrame:
    """One row per route segment between consecutive vertices.

    Columns: route_id, seg_idx, x0, y0, x1, y1, len_deg, len_m, cum_deg0,
    cum_m0, total_deg, total_m, kx, ky (metres per degree of lon and lat at
    the segment's mid-latitude), frac0, frac1.  Zero-length segments from
    repeated vertices are kept so indices match vertex positions.
    """
    v = route_vertices(routes)
    w = Window.partitionBy("route_id").orderBy("vertex_idx")
    nxt = (v.withColumn("x1", F.lead("lon").over(w)).withColumn("y1", F.lead("lat").over(w))
             .withColumn("cum_m1", F.lead("cum_m").over(w)).withColumn("cum_deg1", F.lead("cum_deg").over(w))
             .withColumn("frac1", F.lead("frac").over(w))
             .withColumn("total_deg", F.max("cum_deg").over(Window.partitionBy("route_id")))
             .withColumn("total_m", F.max("cum_m").over(Window.partitionBy("route_id"))))
    s = nxt.where(F.col("x1").isNotNull()).select(
        "route_id", F.col("vertex_idx").alias("seg_idx"),
        F.col("lon").alias("x0"), F.col("lat").alias("y0"), "x1", "y1",
        (F.col("cum_deg1") - F.col("cum_deg")).alias("len_deg"),
        (F.col("cum_m1") - F.col("cum_m")).alias("len_m"),
        F.col("cum_deg").alias("cum_deg0"), F.col("cum_m").alias("cum_m0"),
        "total_deg", "total_m", F.col("frac").alias("frac0"), "frac1")
    kx, ky = metre_scales((F.col("y0") + F.col("y1")) / 2)
    return s.withColumn("kx", kx).withColumn("ky", ky)


def route_tracks(routes: DataFrame) -> DataFrame:
    """Route vertex arrays with per-vertex fractions, for cutting sections.

    Columns: route_id, pts (array of struct lon, lat, frac).
    """
    v = route_vertices(routes)
    return (v.groupBy("route_id")
             .agg(F.sort_array(F.collect_list(F.struct("vertex_idx", "lon", "lat", "frac"))).alias("v"))
             .select("route_id", F.transform("v", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"),
                                                                    p["frac"].alias("frac"))).alias("pts")))
