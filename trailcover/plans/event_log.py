"""Applying the event log run by run, with creates that wait for their document.

The provider may deliver an activity's document after the event that creates it.
Such an activity waits: its events are kept, with the rows that they met.  Each
run takes them up again together with the new events, so that a late document
gives the same tables as one in time, whatever came after the create.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize
from trailcover.operators import changes, docs, events, ledger
from trailcover.operators.grid import broadcast_if_small
from trailcover.plans import jobs
from trailcover.schemas import ACTIVITY_COLUMNS


class Waiting(NamedTuple):
    """What is kept for waiting activities.

    events      their events, and the deauthorisations of their owners
    activities  one row per id: the activity stored before these events, if ``stored``
    athletes    owners who have left since
    """

    events: DataFrame
    activities: DataFrame
    athletes: DataFrame


class Applied(NamedTuple):
    """Tables before and after a run, its events and creates, and what waits for the next run."""

    before: DataFrame
    athletes_before: DataFrame
    activities: DataFrame
    athletes: DataFrame
    classified: DataFrame
    enriched: DataFrame
    waiting: Waiting


def apply_log(stored: DataFrame, athletes: DataFrame, raw: DataFrame, documents: DataFrame, waiting: Waiting | None = None) -> Applied:
    """Apply raw events (seq, body) and those that ``waiting`` holds."""
    if waiting:
        raw = raw.unionByName(waiting.events)
        back = waiting.activities.where("stored").select(*ACTIVITY_COLUMNS)
        stored = stored.join(waiting.activities.select("id"), "id", "left_anti").select(*ACTIVITY_COLUMNS).unionByName(back)
        athletes = athletes.union(waiting.athletes).distinct()
    classified = materialize(events.classify_events(events.parse_events(raw)))
    created = classified.where("action = 'create_activity'").select(F.col("object_id").alias("activity_id"))
    parsed = docs.parse_documents(documents.join(broadcast_if_small(created, changes.MAX_BROADCAST_IDS), "activity_id", "left_semi"))
    enriched = materialize(docs.enrich_creates(classified, parsed, athletes))
    after = changes.apply_events(stored, athletes, classified, enriched)
    return Applied(stored, athletes, after["activities"].select(*ACTIVITY_COLUMNS), after["athletes"], classified, enriched,
                   still_waiting(stored, athletes, classified, enriched))


def still_waiting(stored: DataFrame, athletes: DataFrame, classified: DataFrame, enriched: DataFrame) -> Waiting:
    """What to keep for creates that have no document that can be read."""
    late = materialize(classified.join(enriched.where("status = 'no_document'").select("seq"), "seq", "left_semi").select("object_id", "owner_id"))
    ids, owners = late.select("object_id").distinct(), late.select(F.col("owner_id").alias("object_id")).distinct()
    own = classified.where("action IN ('create_activity', 'update_activity', 'delete_activity')").join(ids, "object_id", "left_semi")
    left = classified.where("action = 'deauthorize_athlete'").join(owners, "object_id", "left_semi")
    rows = ids.withColumnRenamed("object_id", "id").join(stored.withColumn("stored", F.lit(True)), "id", "left")
    return Waiting(own.select("seq", "body").unionByName(left.select("seq", "body")),
                   rows.select(*ACTIVITY_COLUMNS, F.coalesce("stored", F.lit(False)).alias("stored")),
                   athletes.join(left.select(F.col("object_id").alias("id")), "id", "left_semi"))


def create_outcomes(run: Applied, creates: DataFrame) -> DataFrame:
    """What became of the create events ``creates`` (seq, activity_id, owner_id) in a run.

    outcome  unknown_owner if the owner was no athlete at that turn, repeated if the
             activity was there already, waiting without a document, else completed
    current  whether the row that the event inserted is still there, with its name and type
    """
    versions = materialize(changes.activity_versions(run.before, run.athletes_before, run.classified, run.enriched)
                           .join(creates.select(F.col("activity_id").alias("id")).distinct(), "id", "left_semi"))
    left = changes.valid_deauthorizations(run.classified)
    members = run.athletes_before.select(F.col("id").alias("owner_id"), F.lit(True).alias("member")).join(
        left.withColumnRenamed("athlete_id", "owner_id"), "owner_id", "left")
    status = run.enriched.select("seq", "status")
    v, seq = versions.alias("v"), F.col("seq")
    there = F.col("v.id").isNotNull() & (F.col("v.from_seq").isNull() | (F.col("v.from_seq") < seq)) & (F.col("v.to_seq").isNull() | (F.col("v.to_seq") > seq))
    removed = F.col("v.ended_by").isin("delete", "deauthorization") & (F.col("v.to_seq") > seq)
    last = F.when(F.col("v.to_seq").isNull(), F.struct("v.name", "v.activity_type"))
    facts = (creates.join(v, F.col("activity_id") == F.col("v.id"), "left").groupBy("seq", "activity_id", "owner_id")
             .agg(F.coalesce(F.bool_or(there), F.lit(False)).alias("there"), F.coalesce(F.bool_or(removed), F.lit(False)).alias("removed"),
                  F.max(last).alias("last")))
    member = F.col("member").isNotNull() & (F.col("deauth_seq").isNull() | (F.col("deauth_seq") > seq))
    outcome = (F.when(~member, "unknown_owner").when(F.col("there"), "repeated")
               .when(F.col("status") == "no_document", "waiting").otherwise("completed"))
    found = facts.join(members, "owner_id", "left").join(status, "seq", "left").withColumn("outcome", outcome)
    current = (F.col("outcome") == "completed") & ~F.col("removed")
    return found.select("seq", "activity_id", "owner_id", "outcome", current.alias("current"),
                        F.when(current, F.col("last.name")).alias("name"), F.when(current, F.col("last.activity_type")).alias("activity_type"))


def complete_late_creates(spark: SparkSession, data_dir: str, cutoff: str = "2024-08-01 00:00:00") -> DataFrame:
    """The creates whose documents were fetched from ``cutoff`` (UTC) on, and what a second run makes of them.

    Both runs store activities, and the second queues the pairs of completed ones in the ledger.
    """
    stored, athletes, raw, documents, routes, queue = jobs._t(
        spark, data_dir, "activities", "athletes", "webhook_events", "activity_docs", "routes", "processing")
    in_time = documents.where(F.col("fetched_at") < F.to_utc_timestamp(F.lit(cutoff), "UTC"))
    first = apply_log(stored, athletes, raw, in_time)
    waiting = Waiting(*map(materialize, first.waiting))
    late = first.classified.join(first.enriched.where("status = 'no_document'").select("seq"), "seq", "left_semi").select(
        "seq", F.col("object_id").alias("activity_id"), "owner_id")
    second = apply_log(materialize(first.activities), materialize(first.athletes), raw.limit(0), documents, waiting)
    found = materialize(create_outcomes(second, materialize(late)))
    new = materialize(second.activities).join(found.where("current").select(F.col("activity_id").alias("id")), "id", "left_semi")
    materialize(ledger.seed_ledger(queue, new, routes, jobs.SNAPSHOT_TIME).unionByName(queue))
    return found
