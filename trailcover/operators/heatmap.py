"""Heat map of tracks: which web map tiles they pass through.

The square Web Mercator world map is cut into 2^zoom by 2^zoom tiles; x counts
eastwards from longitude -180 and y southwards from the top.  A track is the
line through its points, straight on the map.  Each line segment is cut at the
tile columns it crosses, and in each column it covers a range of rows, so no
tile between two recorded points is missed.  A point on a border belongs to the
tile east or south of it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The poles are infinitely far away on this map; points are moved this close to them.
FARTHEST_LAT = 89.999999


def track_tiles(activities: DataFrame, zoom: int) -> DataFrame:
    """(id, athlete_id, tile_x, tile_y): every tile an activity's track passes through, once."""
    tiles = 1 << zoom
    points = F.filter("summary_track", lambda p: p["lon"].isNotNull() & p["lat"].isNotNull())
    tracks = activities.select("id", "athlete_id", points.alias("t")).where(F.size("t") > 0)
    # A track of one point is a segment from that point to itself.
    ends = F.expr("transform(sequence(0, greatest(size(t) - 2, 0)), i -> struct(t[i] AS a, t[least(i + 1, size(t) - 1)] AS b))")
    segments = tracks.select("id", "athlete_id", F.explode(ends).alias("s"))

    def on_map(point):
        lat = F.greatest(F.least(point["lat"], F.lit(FARTHEST_LAT)), F.lit(-FARTHEST_LAT))
        return F.struct(((point["lon"] + 180) / 360 * tiles).alias("x"),
                        ((0.5 - F.atanh(F.sin(F.radians(lat))) / (2 * math.pi)) * tiles).alias("y"))

    # From west to east, so that the direction of travel makes no difference.
    a, b = on_map(F.col("s.a")), on_map(F.col("s.b"))
    lines = segments.select("id", "athlete_id", F.least(a, b).alias("w"), F.greatest(a, b).alias("e"))
    between = lambda first, last: F.when(first <= last, F.sequence(first, last)).cast("array<int>")
    whole = lambda c: F.floor(c).cast("long")
    inside = lambda c: F.least(F.greatest(c, F.lit(-1)), F.lit(tiles))
    columns = lines.select("*", F.explode(between(
        F.greatest(whole(inside(F.col("w.x"))), F.lit(0)), F.least(whole(inside(F.col("e.x"))), F.lit(tiles - 1)))).alias("tile_x"))
    at = lambda x: F.when(F.col("e.x") > F.col("w.x"), F.col("w.y") + (x - F.col("w.x")) / (F.col("e.x") - F.col("w.x"))
                          * (F.col("e.y") - F.col("w.y")))
    # Where a line goes on into the next column, its point on the border belongs to that column.
    leaves = whole(F.col("e.x")) > F.col("tile_x")
    enter = F.when(F.col("w.x") >= F.col("tile_x"), F.col("w.y")).otherwise(at(F.col("tile_x")))
    leave = F.when(leaves, at(F.col("tile_x") + 1)).otherwise(F.col("e.y"))
    crossed = columns.select("id", "athlete_id", "tile_x", enter.alias("y0"), leave.alias("y1"), leaves.alias("leaves"))
    last = F.when(F.col("leaves") & (F.col("y1") > F.col("y0")), F.ceil(F.col("y1")).cast("long") - 1).otherwise(whole(F.greatest("y0", "y1")))
    rows = between(F.greatest(whole(F.least("y0", "y1")), F.lit(0)), F.least(last, F.lit(tiles - 1)))
    return crossed.select("id", "athlete_id", "tile_x", F.explode(rows).alias("tile_y")).distinct()


def track_heatmap(activities: DataFrame, zoom: int = 14) -> DataFrame:
    """Per tile how many activities, and how many athletes, pass through it."""
    # Counted per athlete first, so that a much visited tile is spread over its athletes.
    per_athlete = track_tiles(activities, zoom).groupBy("tile_x", "tile_y", "athlete_id").agg(F.count("*").alias("n"))
    return per_athlete.groupBy("tile_x", "tile_y").agg(F.sum("n").alias("activities"), F.count("athlete_id").alias("athletes"))
