"""The work ledger: one row per (activity, route) pair to process.

Every job here is a set operation over the ledger; nothing iterates pairs
on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailcover.schemas import PROCESSING_COLUMNS

# Plain SQL restating the simpler ledger jobs, used to check them.
BACKLOG_COUNT_SQL = """
SELECT count(*) AS backlog,
       count(*) FILTER (WHERE processing_started_at IS NULL) AS unclaimed,
       count(*) FILTER (WHERE processing_started_at IS NOT NULL) AS stalled
FROM processing WHERE NOT processed
"""

PENDING_PAIRS_SQL = """
SELECT id, activity_id, route_id, created_at,
       CASE WHEN processing_started_at IS NULL THEN 'unclaimed' ELSE 'stalled' END AS state
FROM processing WHERE NOT processed
"""

ACTIVITY_ROUTE_PAIRS_SQL = """
SELECT p.id, p.activity_id, p.route_id, a.athlete_id, a.summary_track IS NOT NULL AS has_track, p.processed
FROM processing p JOIN activities a ON a.id = p.activity_id JOIN routes r ON r.id = p.route_id
"""

SETTLE_TRACKLESS_PAIRS_SQL = """
SELECT p.id, p.activity_id, p.route_id, a.athlete_id
FROM processing p JOIN activities a ON a.id = p.activity_id
WHERE NOT p.processed AND a.summary_track IS NULL
"""

LEDGER_INTEGRITY_SQL = """
SELECT 'orphan_activity' AS check_name,
       (SELECT count(*) FROM processing p WHERE p.activity_id NOT IN (SELECT id FROM activities)) AS violations
UNION ALL SELECT 'orphan_route',
       (SELECT count(*) FROM processing p WHERE p.route_id NOT IN (SELECT id FROM routes))
UNION ALL SELECT 'duplicate_pair',
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM processing GROUP BY activity_id, route_id))
UNION ALL SELECT 'missing_pair',
       (SELECT count(*) FROM activities a CROSS JOIN routes r
        WHERE NOT EXISTS (SELECT 1 FROM processing p WHERE p.activity_id = a.id AND p.route_id = r.id))
UNION ALL SELECT 'processed_unstarted',
       (SELECT count(*) FROM processing WHERE processed AND processing_started_at IS NULL)
UNION ALL SELECT 'started_before_created',
       (SELECT count(*) FROM processing WHERE processing_started_at < created_at)
"""


def ids_frame(spark, ids) -> DataFrame | None:
    """A one-column DataFrame of ledger ids, or None for no restriction."""
    if ids is None:
        return None
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("string").alias("id")).distinct()
    return spark.createDataFrame([(str(i),) for i in ids], "id string").distinct()


def pending_pairs(ledger: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Unprocessed pairs, optionally only those in ``ids``; state is unclaimed or stalled."""
    p = ledger.where(~F.col("processed"))
    if ids is not None:
        p = p.join(ids, "id", "left_semi")
    return p.select("id", "activity_id", "route_id", "created_at",
                    F.when(F.col("processing_started_at").isNull(), "unclaimed").otherwise("stalled").alias("state"))


def backlog_count(ledger: DataFrame) -> DataFrame:
    return ledger.where(~F.col("processed")).agg(
        F.count("*").alias("backlog"),
        F.count_if(F.col("processing_started_at").isNull()).alias("unclaimed"),
        F.count_if(F.col("processing_started_at").isNotNull()).alias("stalled"))


def mark_processed(ledger: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The ledger with the given pairs (default: every unprocessed one) marked processed."""
    if ids is None:
        return ledger.withColumn("processed", F.lit(True)).select(*PROCESSING_COLUMNS)
    hit = ids.select("id", F.lit(True).alias("_hit"))
    return (ledger.join(hit, "id", "left")
                  .withColumn("processed", F.col("processed") | F.coalesce("_hit", F.lit(False)))
                  .select(*PROCESSING_COLUMNS))


def oldest_pending(ledger: DataFrame, n: int, as_of) -> DataFrame:
    """The ``n`` oldest unclaimed pairs by (created_at, id), stamped with ``as_of``.

    A sort with a limit plans as a top-k per partition and a final merge,
    so no full sort of the ledger is needed.
    """
    top = (ledger.where(F.col("processing_started_at").isNull())
                 .orderBy("created_at", "id").limit(n))
    w = Window.orderBy("created_at", "id")
    return top.select("id", "activity_id", "route_id", "created_at",
                      F.lit(as_of).cast("timestamp").alias("processing_started_at"),
                      F.row_number().over(w).cast("int").alias("rank"))


def stamp_claimed(ledger: DataFrame, claimed: DataFrame, as_of) -> DataFrame:
    """The ledger with ``claimed`` ids stamped as started at ``as_of``."""
    hit = claimed.select("id", F.lit(True).alias("_hit"))
    return (ledger.join(hit, "id", "left")
                  .withColumn("processing_started_at",
                              F.when(F.col("_hit"), F.lit(as_of).cast("timestamp"))
                               .otherwise(F.col("processing_started_at")))
                  .select(*PROCESSING_COLUMNS))


def stalled_pairs(ledger: DataFrame, as_of=None, timeout_s: int = 3600) -> DataFrame:
    """Claimed but unfinished pairs started at or before as_of - timeout."""
    if as_of is None:
        # A single-row aggregate, so broadcasting it is bounded.
        ref = ledger.agg(F.max("created_at").alias("_as_of"))
        base = ledger.crossJoin(F.broadcast(ref))
    else:
        base = ledger.withColumn("_as_of", F.lit(as_of).cast("timestamp"))
    s = base.where(~F.col("processed") & F.col("processing_started_at").isNotNull() &
                   (F.col("processing_started_at") <= F.col("_as_of") - F.make_interval(secs=F.lit(timeout_s))))
    return s.select("id", "activity_id", "route_id", "processing_started_at",
                    (F.unix_seconds("_as_of") - F.unix_seconds("processing_started_at")).alias("stalled_for_s"))


def release_stalled(ledger: DataFrame, stalled: DataFrame) -> DataFrame:
    """The ledger with the stalled pairs' claim cleared so they can be claimed again."""
    hit = stalled.select("id", F.lit(True).alias("_hit"))
    return (ledger.join(hit, "id", "left")
                  .withColumn("processing_started_at",
                              F.when(F.col("_hit"), F.lit(None).cast("timestamp"))
                               .otherwise(F.col("processing_started_at")))
                  .select(*PROCESSING_COLUMNS))


def seed_ledger(ledger: DataFrame, activities: DataFrame, routes: DataFrame, as_of) -> DataFrame:
    """New ledger rows for every activity-route pair that has none.

    The id is derived from the pair itself (``activity_id:route_id``), which
    is unique, stable under re-runs, and has no ':' clash with the UUID form
    of existing ids.
    """
    rids = routes.select(F.col("id").alias("route_id"))
    grid = activities.select(F.col("id").alias("activity_id")).crossJoin(rids)
    new = grid.join(ledger.select("activity_id", "route_id"), ["activity_id", "route_id"], "left_anti")
    return new.select(F.concat_ws(":", F.col("activity_id").cast("string"), "route_id").alias("id"),
                      "activity_id", "route_id", F.lit(False).alias("processed"),
                      F.lit(None).cast("timestamp").alias("processing_started_at"),
                      F.lit(as_of).cast("timestamp").alias("created_at"))


def activity_route_pairs(ledger: DataFrame, activities: DataFrame, routes: DataFrame) -> DataFrame:
    acts = activities.select(F.col("id").alias("activity_id"), "athlete_id",
                             F.col("summary_track").isNotNull().alias("has_track"))
    return (ledger.join(acts, "activity_id")
                  .join(routes.select(F.col("id").alias("route_id")), "route_id", "left_semi")
                  .select("id", "activity_id", "route_id", "athlete_id", "has_track", "processed"))


def ledger_integrity(ledger: DataFrame, activities: DataFrame, routes: DataFrame) -> DataFrame:
    """Violation counts for six checks, every check always present."""
    acts = activities.select(F.col("id").alias("activity_id")).distinct()
    rids = routes.select(F.col("id").alias("route_id")).distinct()
    orphan_a = ledger.join(acts, "activity_id", "left_anti").agg(F.count("*").alias("n"))
    orphan_r = ledger.join(rids, "route_id", "left_anti").agg(F.count("*").alias("n"))
    dup = (ledger.groupBy("activity_id", "route_id").count()
                 .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("n")))
    missing = (acts.crossJoin(rids)
                   .join(ledger.select("activity_id", "route_id"), ["activity_id", "route_id"], "left_anti")
                   .agg(F.count("*").alias("n")))
    states = ledger.agg(
        F.count_if(F.col("processed") & F.col("processing_started_at").isNull()).alias("pu"),
        F.count_if(F.col("processing_started_at") < F.col("created_at")).alias("sb"))
    parts = [orphan_a.select(F.lit("orphan_activity").alias("check_name"), "n"),
             orphan_r.select(F.lit("orphan_route").alias("check_name"), "n"),
             dup.select(F.lit("duplicate_pair").alias("check_name"), "n"),
             missing.select(F.lit("missing_pair").alias("check_name"), "n"),
             states.select(F.lit("processed_unstarted").alias("check_name"), F.col("pu").alias("n")),
             states.select(F.lit("started_before_created").alias("check_name"), F.col("sb").alias("n"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("n").cast("long").alias("violations"))
