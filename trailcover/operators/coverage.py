"""Per-athlete coverage: attributing sections, merging them, measuring metres.

Sections carry their ends as positions on the route (fractions of the planar
length) and as metres along the route, so merging is an interval union and
measuring is a subtraction.  Ground that the route itself passes twice over
the same edge is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcover.operators.corridor import merge_touching
from trailcover.operators.grid import broadcast_if_small, join_routes

# Hot (athlete, route) keys are merged in this many independent buckets
# first, so no single task sorts all of one key's sections.
MERGE_SALT_BUCKETS = 16


def attribute_sections(sections: DataFrame, activities: DataFrame) -> DataFrame:
    """Give each section the owner of its activity; sections of missing activities drop out."""
    owners = activities.select(F.col("id").alias("activity_id"), "athlete_id")
    return sections.join(owners, "activity_id")


def merge_sections(athlete_sections: DataFrame, salt_buckets: int = MERGE_SALT_BUCKETS) -> DataFrame:
    """Union of each athlete's sections per route as maximal disjoint intervals.

    Input needs athlete_id, route_id, activity_id, start_frac, end_frac,
    start_m, end_m.  Returns athlete_id, route_id, interval_idx, start_frac,
    end_frac, start_m, end_m.  The union is taken in two rounds: within
    buckets of activities (bounded work per task even for a very active
    athlete), then across the already reduced buckets.
    """
    s = athlete_sections.select(
        "athlete_id", "route_id",
        F.pmod(F.xxhash64("activity_id"), F.lit(salt_buckets)).alias("_salt"),
        F.struct(F.col("start_frac").alias("frac"), F.col("start_m").alias("m")).alias("lo"),
        F.struct(F.col("end_frac").alias("frac"), F.col("end_m").alias("m")).alias("hi"))
    frac = lambda end: end["frac"]
    first = merge_touching(s, ["athlete_id", "route_id", "_salt"], "lo", "hi", frac)
    merged = merge_touching(first.drop("_salt"), ["athlete_id", "route_id"], "lo", "hi", frac)
    w = Window.partitionBy("athlete_id", "route_id").orderBy("lo")
    return merged.select(
        "athlete_id", "route_id", (F.row_number().over(w) - 1).cast("int").alias("interval_idx"),
        F.col("lo.frac").alias("start_frac"), F.col("hi.frac").alias("end_frac"),
        F.col("lo.m").alias("start_m"), F.col("hi.m").alias("end_m"))


def repeated_edges(route_segments: DataFrame) -> DataFrame:
    """Route segments whose undirected edge occurs more than once in the route.

    Returns route_id, edge (canonical endpoint pair), flipped, frac0, frac1, len_m.
    """
    a = F.struct(F.col("x0").alias("x"), F.col("y0").alias("y"))
    b = F.struct(F.col("x1").alias("x"), F.col("y1").alias("y"))
    e = route_segments.where(F.col("len_m") > 0).select(
        "route_id", "seg_idx", F.struct(F.least(a, b).alias("p"), F.greatest(a, b).alias("q")).alias("edge"),
        (a > b).alias("flipped"), "frac0", "frac1", "len_m", "cum_m0")
    w = Window.partitionBy("route_id", "edge")
    return e.withColumn("_n", F.count("*").over(w)).where(F.col("_n") > 1).drop("_n")


def ground_once(sections: DataFrame, route_segments: DataFrame) -> DataFrame:
    """Sections with repeated ground moved to where the route first runs over it.

    A route may run over an edge more than once.  The part of a section on a
    later pass is moved to the first pass, so that the same ground always has
    the same position; the rest stays.  One section may become several.
    """
    w = Window.partitionBy("route_id", "edge").orderBy("frac0")
    first = lambda c: F.first(c).over(w)
    passes = repeated_edges(route_segments).select(
        "route_id", "frac0", "frac1", F.col("cum_m0").alias("m0"), (F.col("cum_m0") + F.col("len_m")).alias("m1"), "len_m",
        first("frac0").alias("to0"), first("frac1").alias("to1"), first("cum_m0").alias("to_m"),
        (F.col("flipped") != first("flipped")).alias("turned"), F.row_number().over(w).alias("n")).where("n > 1").drop("n")
    later = passes.groupBy("route_id").agg(F.sort_array(F.collect_list(F.struct(
        "frac0", "frac1", "m0", "m1", "len_m", "to0", "to1", "to_m", "turned"))).alias("_later"))
    rows = sections.join(broadcast_if_small(later), "route_id", "left")
    part = lambda a, b, am, bm: F.struct(a.alias("start_frac"), b.alias("end_frac"), am.alias("start_m"), bm.alias("end_m"))
    s, e, sm, em = (F.col(c) for c in ("start_frac", "end_frac", "start_m", "end_m"))
    met = F.filter("_later", lambda p: (p["frac0"] < e) & (p["frac1"] > s))

    def moved(p):
        u0 = (F.greatest(s, p["frac0"]) - p["frac0"]) / (p["frac1"] - p["frac0"])
        u1 = (F.least(e, p["frac1"]) - p["frac0"]) / (p["frac1"] - p["frac0"])
        a, b = F.when(p["turned"], 1 - u1).otherwise(u0), F.when(p["turned"], 1 - u0).otherwise(u1)
        width = p["to1"] - p["to0"]
        return part(p["to0"] + a * width, p["to0"] + b * width, p["to_m"] + a * p["len_m"], p["to_m"] + b * p["len_m"])

    # What lies before, between and after the repeated edges.
    at = lambda f, m: F.struct(f.alias("f"), m.alias("m"))
    starts = F.concat(F.array(at(s, sm)), F.transform("_met", lambda p: at(p["frac1"], p["m1"])))
    ends = F.concat(F.transform("_met", lambda p: at(p["frac0"], p["m0"])), F.array(at(e, em)))
    rest = F.filter(F.zip_with(starts, ends, lambda a, b: part(a["f"], b["f"], a["m"], b["m"])),
                    lambda x: x["end_frac"] > x["start_frac"])
    rows = rows.withColumn("_met", F.coalesce(met, F.expr("slice(_later, 1, 0)")))
    whole = F.array(part(s, e, sm, em))
    parts = F.when(F.coalesce(F.size("_met"), F.lit(0)) <= 0, whole).otherwise(F.concat(rest, F.transform("_met", moved)))
    others = [c for c in sections.columns if c not in ("start_frac", "end_frac", "start_m", "end_m")]
    return rows.select(*others, F.explode(parts).alias("_part")).select(*others, "_part.*")


def covered_length(merged: DataFrame, route_segments: DataFrame) -> DataFrame:
    """Metres covered per (athlete_id, route_id) with some coverage.

    The sum of the merged intervals' metres, less the ground counted twice
    where the route runs over the same edge more than once.
    """
    base = merged.groupBy("athlete_id", "route_id").agg(
        F.sum(F.col("end_m") - F.col("start_m")).alias("covered_length"))
    j = join_routes(merged, repeated_edges(route_segments), ["route_id"]).where(
        (F.col("start_frac") < F.col("frac1")) & (F.col("end_frac") > F.col("frac0")))
    span = F.col("frac1") - F.col("frac0")
    ta = F.try_divide(F.greatest("start_frac", "frac0") - F.col("frac0"), span)
    tb = F.try_divide(F.least("end_frac", "frac1") - F.col("frac0"), span)
    j = j.select("athlete_id", "route_id", "edge", "len_m",
                 F.when(F.col("flipped"), 1 - tb).otherwise(ta).alias("u0"),
                 F.when(F.col("flipped"), 1 - ta).otherwise(tb).alias("u1"))
    counted = j.groupBy("athlete_id", "route_id", "edge").agg(
        F.sum((F.col("u1") - F.col("u0")) * F.col("len_m")).alias("counted"), F.max("len_m").alias("len_m"))
    once = merge_touching(j.select("athlete_id", "route_id", "edge", "u0", "u1"),
                          ["athlete_id", "route_id", "edge"], "u0", "u1")
    once = once.groupBy("athlete_id", "route_id", "edge").agg(F.sum(F.col("u1") - F.col("u0")).alias("u"))
    extra = (counted.join(once.hint("merge"), ["athlete_id", "route_id", "edge"])
                    .groupBy("athlete_id", "route_id")
                    .agg(F.sum(F.col("counted") - F.col("u") * F.col("len_m")).alias("extra")))
    return (base.join(extra.hint("merge"), ["athlete_id", "route_id"], "left")
                .select("athlete_id", "route_id",
                        (F.col("covered_length") - F.coalesce("extra", F.lit(0.0))).alias("covered_length"))
                .where(F.col("covered_length") > 0))


def dense_route_stats(covered: DataFrame, routes: DataFrame, athletes: DataFrame) -> DataFrame:
    """One row per athlete and route, 0.0 where nothing is covered.

    The grid of athletes by routes is the output itself; the route side is
    the small fixed dimension and is broadcast once its size is checked.
    Coverage is aggregated before it is joined in.
    """
    rids = broadcast_if_small(routes.select(F.col("id").alias("route_id")))
    grid = athletes.select(F.col("id").alias("athlete_id")).crossJoin(rids)
    return (grid.join(covered, ["athlete_id", "route_id"], "left")
                .select("route_id", "athlete_id",
                        F.coalesce("covered_length", F.lit(0.0)).alias("covered_length")))
