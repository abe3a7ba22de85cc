"""Activities that no event created, taken in from their fetched documents.

These are activities from before an athlete joined, and those whose create event
was lost.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize, where_computed
from trailcover.operators import changes, docs, ledger
from trailcover.operators.grid import broadcast_if_small
from trailcover.plans import jobs
from trailcover.plans.event_log import apply_log
from trailcover.plans.service import write_table
from trailcover.schemas import ACTIVITY_COLUMNS, PROCESSING_COLUMNS
from trailcover.streaming.state import new_job_folder


def missing_activities(activities: DataFrame, athletes: DataFrame, classified: DataFrame, documents: DataFrame) -> DataFrame:
    """The rows to add to ``activities``: those of documents whose activity is not stored and whose owner is an athlete.

    The latest document that can be read counts.  An activity that its owner has
    deleted, by an event of ``classified``, stays deleted.
    """
    known = activities.select(F.col("id").alias("activity_id"))
    ids = materialize(documents.select("activity_id").distinct().join(known, "activity_id", "left_anti"))
    # Only their documents are worth parsing.
    parsed = materialize(docs.parse_documents(documents.join(broadcast_if_small(ids, changes.MAX_BROADCAST_IDS), "activity_id", "left_semi")))
    deleted = where_computed(classified, F.col("action") == "delete_activity").select("object_id", "owner_id")
    found = docs.latest_documents(parsed).select(F.col("activity_id").alias("object_id"), F.col("athlete_id").alias("owner_id"))
    # Each is stored as if an event had created it.
    creates = found.join(deleted, ["object_id", "owner_id"], "left_anti").selectExpr("0L AS seq", "object_id", "owner_id", "'create_activity' AS action")
    return docs.enrich_creates(creates, parsed, athletes.distinct()).where("status = 'ok'").select(*ACTIVITY_COLUMNS)


def import_missing_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the event log, then add the missing activities; returns the added rows.

    The activities and the ledger, with a pair for each added activity and route,
    are stored in a new folder under the checkpoint folder.
    """
    stored, athletes, raw, documents, routes, queue = jobs._t(
        spark, data_dir, "activities", "athletes", "webhook_events", "activity_docs", "routes", "processing")
    run = apply_log(stored, athletes, raw, documents)
    activities = materialize(run.activities)
    added = materialize(missing_activities(activities, run.athletes, run.classified, documents))
    out = os.path.join(new_job_folder(spark, "import"), "tables")
    write_table(out, "activities", activities.unionByName(added))
    new = ledger.seed_ledger(queue, added, routes, jobs.SNAPSHOT_TIME)
    write_table(out, "processing", queue.select(*PROCESSING_COLUMNS).unionByName(new.select(*PROCESSING_COLUMNS)))
    return added
