"""The ledger and all that is derived from its pairs, kept in place and brought up to date pair by pair.

``process`` computes some ledger pairs and replaces just their rows.  The ledger
is written last: if a run breaks off, its pairs are still pending and are done
again, with the same result.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trailcover import schemas
from trailcover.functions.frames import materialize
from trailcover.operators import coverage
from trailcover.plans import jobs
from trailcover.plans.coverage import CoverageRun
from trailcover.sources.partitioned import PARTITIONS, PartitionedTable

PAIR = ["activity_id", "route_id"]
KEY = ["athlete_id", "route_id"]
TRACK = schemas.TRACK.simpleString()
SECTION = "piece_idx int, start_frac double, end_frac double, start_m double, end_m double"
# Columns, and the key by which a table is partitioned.
TABLES = {
    "relevant_activities": ("activity_id long, route_id string, relevant boolean", ["activity_id"]),
    "intersections": (f"activity_id long, route_id string, piece_idx int, piece_track {TRACK}", ["activity_id"]),
    "route_sections": (f"athlete_id long, route_id string, activity_id long, {SECTION}", KEY),
    "route_stats": ("athlete_id long, route_id string, covered_length double", KEY),
    "processing": (schemas.PROCESSING, ["activity_id"]),
}


class PairStore:
    """Tables under ``folder``; see ``TABLES``.  ``route_stats`` has the keys with some coverage."""

    def __init__(self, spark: SparkSession, folder: str, partitions: int = PARTITIONS):
        self.tables = {name: PartitionedTable(spark, os.path.join(folder, name), StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                                              key, partitions) for name, (schema, key) in TABLES.items()}

    def __getitem__(self, name: str) -> PartitionedTable:
        return self.tables[name]

    def create(self, ledger: DataFrame) -> PairStore:
        """Start with a ledger and nothing derived from it."""
        for name, table in self.tables.items():
            table.create(ledger if name == "processing" else ledger.sparkSession.createDataFrame([], table.schema))
        return self

    def process(self, activities: DataFrame, routes: DataFrame, todo: DataFrame, as_of: datetime) -> tuple[DataFrame, DataFrame]:
        """Compute the ledger rows ``todo``; returns each pair's outcome and the keys that have new sections.

        What was stored for these pairs goes.  Pairs not claimed yet count as claimed at ``as_of``.
        """
        todo = materialize(todo)
        owners = activities.select(F.col("id").alias("activity_id"), "athlete_id")
        pairs = materialize(todo.select(*PAIR).distinct().join(owners, "activity_id", "left"))
        run = CoverageRun(activities, routes, pairs=pairs.select(*PAIR))
        gained = materialize(run.athlete_sections)
        owned = pairs.where("athlete_id IS NOT NULL").select("activity_id", *KEY)
        lost = materialize(self["route_sections"].matching(owned).select(*KEY).distinct())

        self["relevant_activities"].replace(pairs.select(*PAIR), materialize(run.relevance))
        self["intersections"].replace(pairs.select(*PAIR), run.pieces)
        self["route_sections"].replace(owned, gained)
        touched = materialize(gained.select(*KEY).union(lost).distinct())
        merged = coverage.merge_sections(self["route_sections"].matching(touched))
        self["route_stats"].replace(touched, materialize(coverage.covered_length(merged, run.route_segments)))

        started = F.coalesce("processing_started_at", F.lit(as_of).cast("timestamp"))
        done = todo.withColumns({"processed": F.lit(True), "processing_started_at": started})
        outcomes = jobs._pair_outcomes(todo.select("id", *PAIR), activities, routes, run)
        self["processing"].replace(todo.select("activity_id", "id"), done)
        return outcomes, gained.select(*KEY).distinct()

    def release(self, pairs: DataFrame) -> None:
        """Return the ledger rows of ``pairs`` (activity_id, route_id) to pending."""
        rows = materialize(self["processing"].matching(pairs))
        pending = rows.withColumns({"processed": F.lit(False), "processing_started_at": F.lit(None).cast("timestamp")})
        self["processing"].replace(rows.select("activity_id", "id"), pending)

    def stats(self, routes: DataFrame, athletes: DataFrame) -> DataFrame:
        """One row per athlete and route, 0.0 where nothing is covered."""
        return coverage.dense_route_stats(self["route_stats"].read(), routes, athletes)


def changed_routes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids of the routes whose line is another sequence of points than before, new and removed routes included."""
    both = old.alias("old").join(new.alias("new"), F.col("old.id") == F.col("new.id"), "full")
    return both.where(~F.col("old.track").eqNullSafe(F.col("new.track"))).select(F.coalesce("old.id", "new.id").alias("route_id"))


def reprocess_changed_routes(store: PairStore, activities: DataFrame, old: DataFrame, new: DataFrame, as_of: datetime) -> DataFrame:
    """Process the pairs of changed routes again on their new lines.

    Returns route_id, athlete_id, old_length and new_length for the keys of
    changed routes that had or have coverage; all other results stay as stored.
    """
    changed = materialize(changed_routes(old, new))
    lengths = lambda name: store["route_stats"].read().join(F.broadcast(changed), "route_id").withColumnRenamed("covered_length", name)
    before = materialize(lengths("old_length"))
    store.release(materialize(store["processing"].read().join(F.broadcast(changed), "route_id").select(*PAIR).distinct()))
    todo = store["processing"].read().where("NOT processed").join(F.broadcast(changed), "route_id", "left_semi")
    store.process(activities, new, todo, as_of)
    zero = lambda name: F.coalesce(name, F.lit(0.0)).alias(name)
    return before.join(lengths("new_length"), KEY, "full").select("route_id", "athlete_id", zero("old_length"), zero("new_length"))
