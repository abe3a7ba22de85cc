"""One run that brings the whole service up to date and stores every table it changes.

A *snapshot* is a folder of tables as ``<name>.parquet``: athletes, activities,
routes and the processing ledger, and, once a run has written it, the tables
derived from them.  A run reads one snapshot and the event log and writes the
next snapshot to a new folder, so that a failed run leaves the earlier one as it
was.  ``event_progress`` is written last; a folder without it is incomplete.

Derived tables:

relevant_activities  the relevance test of every processed pair with a track
intersections        corridor pieces of the relevant pairs
route_sections       the stretch of route of each piece, with its athlete
route_stats          covered metres per athlete and route
processed_pairs      what this run processed, with outcomes
rejected_events      events that this run did not apply, with the reason
event_progress       the last event that is applied
waiting_events, waiting_activities, waiting_athletes
                     creates that wait for their document (see ``event_log``)
"""

from __future__ import annotations

import os
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize
from trailcover.operators import changes, coverage, ledger
from trailcover.plans import jobs
from trailcover.plans.coverage import CoverageRun
from trailcover.plans.event_log import Waiting, apply_log
from trailcover.schemas import PROCESSING_COLUMNS
from trailcover.sources.tables import scan_table, table_path
from trailcover.streaming.state import new_job_folder

PAIR = ["activity_id", "route_id"]
KEY = ["athlete_id", "route_id"]
WAITING = ["waiting_events", "waiting_activities", "waiting_athletes"]
DERIVED = ["relevant_activities", "intersections", "route_sections", "route_stats"]


def derived_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame | None:
    """A derived table of a snapshot, or None if no run has written one yet."""
    try:
        return spark.read.parquet(table_path(snapshot, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def joined(old: DataFrame | None, new: DataFrame, keep: DataFrame) -> DataFrame:
    """``new`` rows and those ``old`` ones whose pair is in ``keep``."""
    return new if old is None else old.join(keep, PAIR, "left_semi").unionByName(new)


class Processed(NamedTuple):
    """What processing a set of ledger pairs gives: the stored derived tables and what changed."""

    derived: dict[str, DataFrame]
    outcomes: DataFrame
    touched: DataFrame


def write_table(out: str, name: str, table: DataFrame) -> DataFrame:
    table.write.parquet(table_path(out, name))
    return table.sparkSession.read.schema(table.schema).parquet(table_path(out, name))


def process_pairs(out: str, activities: DataFrame, athletes: DataFrame, routes: DataFrame, queue: DataFrame, todo: DataFrame,
                  as_of: datetime, old: dict[str, DataFrame] | None = None, scope: DataFrame | None = None) -> Processed:
    """Process the ledger rows ``todo`` and store the ledger and the derived tables in ``out``.

    Only these pairs are computed, and only the (athlete, route) keys that gain
    or lose sections are merged again.  ``old`` holds the derived tables so far;
    rows of pairs that ``queue`` no longer has as processed are left out.
    ``scope`` names further pairs to compute where there are no tables so far.
    """
    pending = todo.select(*PAIR).distinct()
    run = CoverageRun(activities, routes, pairs=materialize((pending if scope is None else scope.select(*PAIR)).distinct()))
    done = materialize(queue.where("processed").select(*PAIR).distinct().join(pending, PAIR, "left_anti"))
    gained = materialize(run.athlete_sections)
    fresh = {"relevant_activities": run.relevance, "intersections": run.pieces.select(*PAIR, "piece_idx", "piece_track"),
             "route_sections": gained}
    derived = {name: write_table(out, name, joined(old[name] if old else None, rows, done)) for name, rows in fresh.items()}

    touched = gained.select(*KEY)
    if old:
        touched = touched.union(old["route_sections"].join(done, PAIR, "left_anti").select(*KEY))
    touched = materialize(touched.distinct())
    sections = derived["route_sections"].join(touched, KEY, "left_semi")
    covered = coverage.covered_length(coverage.merge_sections(sections), run.route_segments)
    if old:
        kept = old["route_stats"].where("covered_length > 0").select(*KEY, "covered_length")
        covered = covered.unionByName(kept.join(touched, KEY, "left_anti"))
    derived["route_stats"] = write_table(out, "route_stats", coverage.dense_route_stats(covered, routes, athletes))

    claimed = todo.where("processing_started_at IS NULL").select("id").distinct()
    write_table(out, "processing", ledger.mark_processed(ledger.stamp_claimed(queue, claimed, as_of), todo.select("id").distinct()))
    outcomes = jobs._pair_outcomes(todo.select("id", *PAIR), activities, routes, run)
    return Processed(derived, outcomes, touched)


def rejected_events(classified: DataFrame, enriched: DataFrame) -> DataFrame:
    """Events that are not applied, with their bodies and the reason; creates without a document wait instead."""
    unusable = enriched.where("status NOT IN ('ok', 'no_document')").select("seq", F.col("status").alias("reason"))
    return (classified.where("reject_reason IS NOT NULL").select("seq", "body", F.col("reject_reason").alias("reason"))
            .unionByName(classified.select("seq", "body").join(unusable, "seq")))


def catch_up(spark: SparkSession, snapshot: str, log: str, out: str, as_of: datetime = jobs.SNAPSHOT_TIME) -> DataFrame:
    """Apply new events, queue missing pairs, process what is pending; returns the pairs processed.

    ``log`` holds webhook_events and activity_docs; events up to the snapshot's
    progress are skipped.  ``out`` must not exist.  A snapshot without derived
    tables gets those of its already processed pairs in the same run, so that
    its statistics are whole; these pairs are not reported.
    """
    stored, athletes, routes, queue = (scan_table(spark, snapshot, n) for n in ("activities", "athletes", "routes", "processing"))
    progress = derived_table(spark, snapshot, "event_progress")
    last = progress.first()["last_seq"] if progress else None
    raw = scan_table(spark, log, "webhook_events")
    raw = raw if last is None else raw.where(F.col("seq") > last)

    # The event log, with the creates that have waited for their documents.
    kept = [derived_table(spark, snapshot, name) for name in WAITING]
    run = apply_log(stored, athletes, raw, scan_table(spark, log, "activity_docs"), None if None in kept else Waiting(*kept))
    activities = write_table(out, "activities", run.activities)
    write_table(out, "rejected_events", rejected_events(run.classified, run.enriched))
    for name, rows in zip(WAITING, run.waiting):
        write_table(out, name, rows)
    routes = write_table(out, "routes", routes)

    # The ledger: pairs of removed activities go, even where the id is created again.
    removed = changes.removed_activities(run.before, run.athletes_before, run.classified)
    queue = (queue.join(removed.select(F.col("id").alias("activity_id")), "activity_id", "left_anti")
             .join(activities.select(F.col("id").alias("activity_id")), "activity_id", "left_semi").select(*PROCESSING_COLUMNS))
    new = ledger.seed_ledger(queue, activities, routes, as_of)
    queue = materialize(queue.withColumn("queued", F.lit(False)).unionByName(new.withColumn("queued", F.lit(True))))
    todo = queue.where("NOT processed")

    athletes = write_table(out, "athletes", run.athletes)
    old = {name: derived_table(spark, snapshot, name) for name in DERIVED}
    first = old["route_sections"] is None
    found = process_pairs(out, activities, athletes, routes, queue, todo, as_of, None if first else old, queue if first else None)
    outcomes = found.outcomes.join(todo.select("id", "queued"), "id").dropDuplicates(PAIR)
    processed = write_table(out, "processed_pairs", outcomes.select(*PAIR, "queued", "outcome", "sections"))
    write_table(out, "event_progress", raw.agg(F.greatest(F.max("seq"), F.lit(last).cast("long")).alias("last_seq")))
    return processed


def service_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """``catch_up`` for a folder that holds both the tables and the log; the next snapshot goes to the checkpoint folder."""
    return catch_up(spark, data_dir, data_dir, os.path.join(new_job_folder(spark, "service"), "snapshot"))
