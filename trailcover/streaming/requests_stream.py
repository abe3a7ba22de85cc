"""Raw event requests, taken in as they land and numbered in order of arrival.

A receiver lands requests as JSON lines, ``{"body": "<the request's text>"}``,
which keep line breaks and all other characters of the text.  A line that is no
such object counts as a request with the line as its text.  Files arrive in the
order of their modification times, which should differ; equal times are taken by
name within a micro-batch.

Each micro-batch continues the numbers of the one before, which it finds stored
under that batch's number.  A batch that is repeated gives its requests the same
numbers, so neither restarts nor the division into batches bear on the result.
The numbered events are the table ``webhook_events`` of the output folder, where
all event jobs can read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize
from trailcover.operators.grid import broadcast_if_small
from trailcover.sources.tables import table_path
from trailcover.streaming.state import VersionedTables

REQUEST = "body string, other string"
SPLIT = ["arrived", "file", "start"]


def number_requests(requests: DataFrame, last: int) -> DataFrame:
    """(seq, body) of ``requests`` (body and SPLIT), numbered from ``last`` + 1 by file, then by place in the file.

    A large file is read in several splits.  Each task numbers its own rows, and
    only the counts per split are put in order, so no rows are sorted or moved.
    """
    rows = materialize(requests.withColumn("row", F.monotonically_increasing_id()))
    splits = rows.groupBy(*SPLIT).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(*SPLIT).rowsBetween(Window.unboundedPreceding, -1))
    shifts = materialize(splits.select(*SPLIT, (F.coalesce(before, F.lit(0)) + last + 1 - F.col("first")).alias("shift")))
    return rows.join(broadcast_if_small(shifts), SPLIT).select((F.col("row") + F.col("shift")).alias("seq"), "body")


def start_request_stream(spark: SparkSession, landing: str, out: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Start numbering the requests that land in ``landing``; returns the StreamingQuery.  A restart names the same ``out``."""
    log = VersionedTables(spark, out)
    events = os.path.basename(table_path(out, "webhook_events"))

    def number(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        last = log.read("last_seq", "last long", batch_id - 1).first()["last"] if batch_id else 0
        numbered = materialize(number_requests(batch, last))
        log.write(batch_id, {events: numbered, "last_seq": numbered.agg((F.count("*") + last).alias("last"))})

    reader = spark.readStream.schema(REQUEST).option("columnNameOfCorruptRecord", "other")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.json(landing).select(
        F.coalesce("body", "other", F.lit("")).alias("body"), F.col("_metadata.file_modification_time").alias("arrived"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    writer = requests.writeStream.foreachBatch(number).option("checkpointLocation", os.path.join(out, "_stream"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
