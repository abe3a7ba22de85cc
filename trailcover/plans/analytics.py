"""Reports built on the coverage stages: rankings, shares, history and heat.

All of them reuse the per-activity sections, which do not depend on other
activities, so "coverage as of a date" or "what an activity added" is a
re-merge of a subset of sections rather than a new geometric computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize
from trailcover.operators import coverage, routes as routes_op
from trailcover.operators.corridor import merge_touching
from trailcover.plans.coverage import CoverageRun

# An athlete's section ends on a route are sorted in up to so many parts.
FRACTION_BINS = 1024


def covered_from_sections(run: CoverageRun, athlete_sections: DataFrame) -> DataFrame:
    """covered_length per (athlete_id, route_id) for any subset of sections."""
    merged = coverage.merge_sections(athlete_sections)
    return coverage.covered_length(merged, run.route_segments)


def route_sections_by_sport(run: CoverageRun) -> DataFrame:
    """Per route and activity type: activities with a section, their athletes, and the metres these covered.

    An athlete's ground counts once per type, however often it was travelled.
    """
    types = run.activities.select(F.col("id").alias("activity_id"), "activity_type")
    sections = run.athlete_sections.join(types, "activity_id")
    counts = sections.groupBy("route_id", "activity_type").agg(
        F.countDistinct("activity_id").alias("activities"), F.countDistinct("athlete_id").alias("athletes"))
    # An athlete on one type of activity is merged like an athlete of its own.
    who = F.struct("athlete_id", "activity_type").alias("athlete_id")
    covered = covered_from_sections(run, sections.select(who, *(c for c in sections.columns if c not in ("athlete_id", "activity_type"))))
    metres = covered.groupBy("route_id", F.col("athlete_id.activity_type").alias("activity_type")).agg(
        F.sum("covered_length").alias("covered_m"))
    return (counts.join(metres, ["route_id", "activity_type"], "left")
                  .select("route_id", "activity_type", "activities", "athletes", F.coalesce("covered_m", F.lit(0.0)).alias("covered_m")))


def coverage_as_of(run: CoverageRun, as_of: str = "2022-01-01 00:00:00") -> DataFrame:
    """Coverage from activities that started before ``as_of`` only."""
    early = run.activities.where(F.col("start_date") < F.lit(f"{as_of} UTC").cast("timestamp")).select(
        F.col("id").alias("activity_id"))
    return covered_from_sections(run, run.athlete_sections.join(early, "activity_id", "left_semi"))


def route_trips(run: CoverageRun) -> DataFrame:
    """Outings of an athlete on a route on the same or consecutive UTC days, joined into trips.

    ``covered_m`` is the ground that the trip's activities cover by themselves.
    """
    key = ["athlete_id", "route_id"]
    day = F.date_from_unix_date(F.floor(F.unix_seconds("start_date") / 86400).cast("int"))
    sections = materialize(run.athlete_sections.join(run.activities.select(F.col("id").alias("activity_id"), day.alias("day")), "activity_id"))
    # Consecutive days less their rank give the same date.
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("day"))
    days = sections.select(*key, "day").distinct().withColumn("run", F.date_sub("day", rank))
    days = days.select(*key, "day", F.min("day").over(Window.partitionBy(*key, "run")).alias("first_day"))
    sections = sections.join(days, [*key, "day"])
    trips = sections.groupBy(*key, "first_day").agg(F.max("day").alias("last_day"), F.countDistinct("activity_id").alias("activities"))
    # A trip is merged like an athlete of its own.
    who = F.struct("athlete_id", "first_day").alias("athlete_id")
    covered = covered_from_sections(run, sections.select(who, *(c for c in sections.columns if c not in ("athlete_id", "first_day"))))
    covered = covered.select("athlete_id.*", "route_id", F.col("covered_length").alias("covered_m"))
    return trips.join(covered, [*key, "first_day"], "left").select(
        *key, "first_day", "last_day", "activities", F.coalesce("covered_m", F.lit(0.0)).alias("covered_m"))


def stale_route_stats(run: CoverageRun, deleted: DataFrame, tolerance_m: float = 0.01) -> DataFrame:
    """Statistics that are wrong if they are not refreshed after the activities ``deleted`` (id) are gone.

    Only athletes and routes with a section of a deleted activity are measured again.
    """
    key = ["athlete_id", "route_id"]
    gone = deleted.select(F.col("id").alias("activity_id")).distinct()
    touched = materialize(run.athlete_sections.join(gone, "activity_id", "left_semi").select(*key).distinct())
    left = run.athlete_sections.join(touched, key, "left_semi").join(gone, "activity_id", "left_anti")
    fresh = covered_from_sections(run, left).withColumnRenamed("covered_length", "fresh_length")
    stored = run.covered.join(touched, key, "left_semi").withColumnRenamed("covered_length", "stored_length")
    return (stored.join(fresh, key, "left").select(*key, "stored_length", F.coalesce("fresh_length", F.lit(0.0)).alias("fresh_length"))
            .where(F.abs(F.col("stored_length") - F.col("fresh_length")) > tolerance_m))


def route_leaderboard(run: CoverageRun, k: int = 10) -> DataFrame:
    lengths = routes_op.route_lengths(run.routes).select("route_id", "length_m")
    w = Window.partitionBy("route_id").orderBy(F.col("covered_length").desc(), F.col("athlete_id"))
    ranked = run.covered.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return (ranked.join(lengths, "route_id")
                  .select("route_id", "rank", "athlete_id", "covered_length",
                          (100 * F.col("covered_length") / F.col("length_m")).alias("pct")))


def route_completion(run: CoverageRun) -> DataFrame:
    lengths = routes_op.route_lengths(run.routes).select("route_id", F.col("length_m").alias("route_length_m"))
    return (run.covered.join(lengths, "route_id")
                       .select("athlete_id", "route_id", "covered_length", "route_length_m",
                               (100 * F.col("covered_length") / F.col("route_length_m")).alias("pct")))


def athlete_progress(run: CoverageRun) -> DataFrame:
    acts = run.activities.groupBy(F.col("athlete_id")).agg(
        F.count("*").alias("activities"), F.count("summary_track").alias("with_track"))
    cov = run.covered.groupBy("athlete_id").agg(
        F.count("*").alias("routes_touched"), F.sum("covered_length").alias("total_covered_m"),
        F.min_by("route_id", F.struct(-F.col("covered_length"), F.col("route_id"))).alias("best_route_id"))
    return (run.athletes.select(F.col("id").alias("athlete_id"))
               .join(acts, "athlete_id", "left").join(cov, "athlete_id", "left")
               .select("athlete_id", F.coalesce("activities", F.lit(0)).alias("activities"),
                       F.coalesce("with_track", F.lit(0)).alias("with_track"),
                       F.coalesce("routes_touched", F.lit(0)).alias("routes_touched"),
                       F.coalesce("total_covered_m", F.lit(0.0)).alias("total_covered_m"), "best_route_id"))


def route_popularity(run: CoverageRun) -> DataFrame:
    rel = run.relevant.groupBy("route_id").agg(F.countDistinct("activity_id").alias("relevant_activities"))
    cov_acts = run.section_bounds.groupBy("route_id").agg(F.countDistinct("activity_id").alias("covering_activities"))
    ath = run.covered.groupBy("route_id").agg(F.count("*").alias("athletes"),
                                              F.sum("covered_length").alias("covered_m_total"))
    return (run.routes.select(F.col("id").alias("route_id"))
               .join(rel, "route_id", "left").join(cov_acts, "route_id", "left").join(ath, "route_id", "left")
               .select("route_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ("relevant_activities", "covering_activities", "athletes")],
                       F.coalesce("covered_m_total", F.lit(0.0)).alias("covered_m_total")))


def approx_route_athletes(run: CoverageRun) -> DataFrame:
    """HyperLogLog++ estimates (1% relative standard deviation) of distinct athletes."""
    owners = run.activities.select(F.col("id").alias("activity_id"), "athlete_id")
    near = (run.relevant.join(owners, "activity_id").groupBy("route_id")
               .agg(F.approx_count_distinct("athlete_id", 0.01).alias("athletes_near")))
    cov = run.covered.groupBy("route_id").agg(F.approx_count_distinct("athlete_id", 0.01).alias("athletes_covering"))
    return (run.routes.select(F.col("id").alias("route_id"))
               .join(near, "route_id", "left").join(cov, "route_id", "left")
               .select("route_id", F.coalesce("athletes_near", F.lit(0)).cast("double").alias("athletes_near"),
                       F.coalesce("athletes_covering", F.lit(0)).cast("double").alias("athletes_covering")))


def once_sections(run: CoverageRun) -> DataFrame:
    """Every athlete's sections, with ground that a route repeats in one place."""
    return coverage.ground_once(run.athlete_sections.select(
        "athlete_id", "route_id", "activity_id", "start_frac", "end_frac", "start_m", "end_m"), run.route_segments)


def first_cover(run: CoverageRun) -> DataFrame:
    """Stretches of each athlete's route ground with the first activity that covers them."""
    acts = run.activities.select(F.col("id").alias("activity_id"), "start_date")
    return earliest_cover(once_sections(run).join(acts, "activity_id"))


def earliest_cover(sections: DataFrame) -> DataFrame:
    """athlete_id, route_id, lo, hi, lo_m, hi_m, activity_id, start_date: who came first where.

    The ends of all sections cut an athlete's route into numbered stretches.
    Each section is written as a few ranges of 2^level stretches that start at
    a multiple of their size, and each range keeps its earliest activity by
    (start_date, activity_id).  A stretch then looks up the one range per level
    that holds it, so the work grows as n log n with an athlete's sections.
    """
    keys = ["athlete_id", "route_id"]
    sections = sections.where("end_frac > start_frac")
    ends = (sections.select(*keys, F.col("start_frac").alias("lo"), F.col("start_m").alias("lo_m"))
            .union(sections.select(*keys, "end_frac", "end_m")).groupBy(*keys, "lo").agg(F.min("lo_m").alias("lo_m"))
            .withColumn("bin", F.floor(F.col("lo") * FRACTION_BINS)))
    # Numbered within bins first, so that no task sorts all ends of a very active athlete.
    in_bin = Window.partitionBy(*keys, "bin").orderBy("lo")
    of_key = Window.partitionBy(*keys).orderBy("bin")
    bins = ends.groupBy(*keys, "bin").agg(F.count("*").alias("n"), F.min(F.struct("lo", "lo_m")).alias("first"))
    bins = bins.select(*keys, "bin", (F.sum("n").over(of_key) - F.col("n")).alias("before"), F.lead("first").over(of_key).alias("next"),
                       F.sum("n").over(Window.partitionBy(*keys)).alias("total"))
    following = F.lead(F.struct("lo", "lo_m")).over(in_bin)
    ends = ends.select("*", F.row_number().over(in_bin).alias("place"), following.alias("following")).join(bins, [*keys, "bin"])
    ends = materialize(ends.select(*keys, "lo", "lo_m", (F.col("before") + F.col("place") - 1).alias("at"), "total",
                                   F.coalesce("following", "next").alias("hi")))

    number = lambda end, name: ends.select(*keys, F.col("lo").alias(end), F.col("at").alias(name))
    spans = sections.join(number("start_frac", "a"), [*keys, "start_frac"]).join(number("end_frac", "b"), [*keys, "end_frac"])
    ranges = F.expr("""
        flatten(transform(sequence(0, cast(log2(b - a) AS int) + 1), level ->
            filter(array(struct(level, shiftright(a + shiftleft(1L, level) - 1, level) AS at, 1 AS odd),
                         struct(level, shiftright(b, level) - 1 AS at, 0 AS odd)),
                   r -> r.at % 2 = r.odd
                        AND shiftright(a + shiftleft(1L, level) - 1, level) < shiftright(b, level))))""")
    earliest = (spans.select(*keys, "start_date", "activity_id", F.explode(ranges).alias("r"))
                .groupBy(*keys, F.col("r.level").alias("level"), F.col("r.at").alias("range"))
                .agg(F.min(F.struct("start_date", "activity_id")).alias("first")))
    levels = ends.where("hi IS NOT NULL").select(
        *keys, "lo", "lo_m", "hi", "at", F.explode(F.expr("sequence(0, cast(log2(total) AS int) + 1)")).alias("level"))
    return (levels.withColumn("range", F.expr("shiftright(at, level)")).join(earliest, [*keys, "level", "range"])
            .groupBy(*keys, "lo").agg(F.first("lo_m").alias("lo_m"), F.first("hi").alias("hi"), F.min("first").alias("first"))
            .select(*keys, "lo", "hi.lo", "lo_m", "hi.lo_m", "first.activity_id", "first.start_date")
            .toDF(*keys, "lo", "hi", "lo_m", "hi_m", "activity_id", "start_date"))


def new_ground_per_activity(run: CoverageRun) -> DataFrame:
    """Metres each activity covered that its athlete had not covered before."""
    fc = materialize(first_cover(run))
    new = fc.groupBy("activity_id", "route_id").agg(F.sum(F.col("hi_m") - F.col("lo_m")).alias("new_m"))
    own = merge_touching(once_sections(run).select(
        "activity_id", "route_id", "athlete_id",
        F.struct(F.col("start_frac").alias("f"), F.col("start_m").alias("m")).alias("lo"),
        F.struct(F.col("end_frac").alias("f"), F.col("end_m").alias("m")).alias("hi")),
        ["activity_id", "route_id", "athlete_id"], "lo", "hi")
    own = own.groupBy("activity_id", "route_id", "athlete_id").agg(
        F.sum(F.col("hi.m") - F.col("lo.m")).alias("section_m"))
    acts = run.activities.select(F.col("id").alias("activity_id"), "start_date")
    return (own.join(acts, "activity_id").join(new, ["activity_id", "route_id"], "left")
               .select("activity_id", "route_id", "athlete_id", "start_date", "section_m",
                       F.coalesce("new_m", F.lit(0.0)).alias("new_m")))


def coverage_growth_by_month(run: CoverageRun) -> DataFrame:
    """Covered metres at the end of every month in which an athlete added a section."""
    fc = materialize(first_cover(run))
    gained = (fc.groupBy("athlete_id", "route_id", F.trunc("start_date", "month").alias("month"))
                .agg(F.sum(F.col("hi_m") - F.col("lo_m")).alias("gained_m")))
    acts = run.activities.select(F.col("id").alias("activity_id"), "start_date")
    months = (run.athlete_sections.join(acts, "activity_id")
                 .select("athlete_id", "route_id", F.trunc("start_date", "month").alias("month")).distinct())
    m = months.join(gained, ["athlete_id", "route_id", "month"], "left").fillna(0.0, ["gained_m"])
    w = Window.partitionBy("athlete_id", "route_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select("athlete_id", "route_id", "month", F.sum("gained_m").over(w).alias("covered_length"), "gained_m")


def uncovered_stretches(run: CoverageRun) -> DataFrame:
    """Gaps in [0, 1] between each athlete's merged intervals, with their metres."""
    mg = run.merged
    total = run.route_segments.groupBy("route_id").agg(F.max("total_m").alias("total_m"))
    w = Window.partitionBy("athlete_id", "route_id").orderBy("start_frac")
    inner = mg.select("athlete_id", "route_id",
                      F.coalesce(F.lag("end_frac").over(w), F.lit(0.0)).alias("start_frac"),
                      F.coalesce(F.lag("end_m").over(w), F.lit(0.0)).alias("start_m"),
                      F.col("start_frac").alias("end_frac"), F.col("start_m").alias("end_m"))
    last = (mg.groupBy("athlete_id", "route_id").agg(F.max(F.struct("end_frac", "end_m")).alias("e"))
              .join(total, "route_id")
              .select("athlete_id", "route_id", F.col("e.end_frac").alias("start_frac"),
                      F.col("e.end_m").alias("start_m"), F.lit(1.0).alias("end_frac"), F.col("total_m").alias("end_m")))
    gaps = inner.unionByName(last).where(F.col("end_frac") > F.col("start_frac"))
    w2 = Window.partitionBy("athlete_id", "route_id").orderBy("start_frac")
    return gaps.select("athlete_id", "route_id", (F.row_number().over(w2) - 1).cast("int").alias("gap_idx"),
                       "start_frac", "end_frac", (F.col("end_m") - F.col("start_m")).alias("length_m"))


def route_segment_heat(run: CoverageRun, bin_m: float = 1000.0) -> DataFrame:
    """Distinct athletes and activities overlapping each bin_m stretch of each route by more than 1 m."""
    total = run.route_segments.groupBy("route_id").agg(F.max("total_m").alias("total_m"))
    bins = total.select("route_id", "total_m", F.explode(F.sequence(
        F.lit(0), F.greatest(F.ceil(F.col("total_m") / bin_m).cast("int") - 1, F.lit(0)))).alias("bin_idx"))
    bins = bins.select("route_id", F.col("bin_idx").cast("int").alias("bin_idx"),
                       (F.col("bin_idx") * bin_m).alias("start_m"),
                       F.least((F.col("bin_idx") + 1) * bin_m, F.col("total_m")).alias("end_m"))
    s = run.athlete_sections.select(
        "route_id", "athlete_id", "activity_id", F.col("start_m").alias("s0"), F.col("end_m").alias("s1"),
        F.explode(F.sequence(F.floor(F.col("start_m") / bin_m).cast("int"),
                             F.floor(F.col("end_m") / bin_m).cast("int"))).alias("bin_idx"))
    hits = (s.join(bins, ["route_id", "bin_idx"])
             .where(F.least("s1", "end_m") - F.greatest("s0", "start_m") > 1.0)
             .groupBy("route_id", "bin_idx")
             .agg(F.countDistinct("athlete_id").alias("athletes"), F.countDistinct("activity_id").alias("activities")))
    return (bins.join(hits, ["route_id", "bin_idx"], "left")
                .select("route_id", "bin_idx", "start_m", "end_m",
                        F.coalesce("athletes", F.lit(0)).cast("long").alias("athletes"),
                        F.coalesce("activities", F.lit(0)).cast("long").alias("activities")))


def approx_covered_length(run: CoverageRun, cell_deg: float = 0.01) -> DataFrame:
    """Quick estimate: route metres in the grid cells an athlete's tracks pass through.

    No clipping, projection or merging: each route segment's length is
    booked to the cell of its midpoint, and an athlete is credited with
    every route cell that one of their track points falls in.
    """
    from trailcover.operators.grid import cell_key

    rc = run.route_segments.select(
        "route_id", "len_m",
        cell_key(F.floor((F.col("x0") + F.col("x1")) / 2 / cell_deg),
                 F.floor((F.col("y0") + F.col("y1")) / 2 / cell_deg)).alias("cell"))
    rc = rc.groupBy("route_id", "cell").agg(F.sum("len_m").alias("m"))
    ac = (run.activities.where(F.col("summary_track").isNotNull())
             .select("athlete_id", F.explode("summary_track").alias("p"))
             .select("athlete_id", cell_key(F.floor(F.col("p.lon") / cell_deg),
                                            F.floor(F.col("p.lat") / cell_deg)).alias("cell"))
             .distinct())
    return (ac.join(rc, "cell").groupBy("athlete_id", "route_id")
              .agg(F.sum("m").alias("approx_covered_length")))
