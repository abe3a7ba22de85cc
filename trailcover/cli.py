"""Batch entry points.

    python -m trailcover.cli coverage --data DIR --out DIR [--master local[8]]
    python -m trailcover.cli catch-up --data DIR --log DIR --out DIR [--master local[8]]
    python -m trailcover.cli land --requests DIR --out DIR [--master local[8]]
    python -m trailcover.cli follow --log DIR --data DIR --state DIR [--master local[8]]

``catch-up`` applies the event log to a snapshot and processes what is pending
(see ``trailcover.plans.service``).  ``coverage`` computes one data folder afresh
and writes relevant_activities (true and false rows), intersections (one row per
corridor piece), route_sections and route_stats as Parquet under --out.
For these two the folder --out must not hold results yet.

``land`` numbers the event requests that have landed since its last run, and
``follow`` then applies the new events to the activities kept under --state.
Both are streams that end when they have taken in everything; run them in turn,
with the same folders each time.
"""

from __future__ import annotations

import argparse
import os
from datetime import datetime, timezone

from trailcover.plans.coverage import CoverageRun
from trailcover.plans.service import catch_up
from trailcover.session import build_session
from trailcover.sources.tables import scan_table, table_path
from trailcover.streaming.changes_stream import start_change_stream
from trailcover.streaming.requests_stream import start_request_stream


def write_coverage(spark, data_dir: str, out_dir: str) -> None:
    acts, routes, athletes = (scan_table(spark, data_dir, n) for n in ("activities", "routes", "athletes"))
    run = CoverageRun(acts, routes, athletes)
    outputs = {
        "relevant_activities": run.relevance,
        "intersections": run.pieces.select("activity_id", "route_id", "piece_idx",
                                           run.pieces["piece_track"].alias("intersection_track")),
        "route_sections": run.sections.select("activity_id", "route_id", "piece_idx", "start_frac", "end_frac",
                                              "section_track", "length_m"),
        "route_stats": run.stats,
    }
    for name, df in outputs.items():
        df.write.parquet(os.path.join(out_dir, name))


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="trailcover")
    sub = parser.add_subparsers(dest="command", required=True)
    cov = sub.add_parser("coverage", help="compute route coverage for one data folder")
    cov.add_argument("--data", required=True, help="folder holding the input tables as <name>.parquet")
    cov.add_argument("--out", required=True, help="folder for the derived tables")
    cov.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    up = sub.add_parser("catch-up", help="apply new events and process all pending pairs")
    up.add_argument("--data", required=True, help="folder holding the last snapshot")
    up.add_argument("--log", required=True, help="folder holding webhook_events and activity_docs")
    up.add_argument("--out", required=True, help="new folder for the next snapshot")
    up.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    land = sub.add_parser("land", help="number landed event requests")
    land.add_argument("--requests", required=True, help="folder of JSON lines with a body each")
    land.add_argument("--out", required=True, help="folder that holds the table webhook_events")
    land.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    follow = sub.add_parser("follow", help="apply new events to the activities")
    follow.add_argument("--log", required=True, help="folder holding webhook_events, as land writes it")
    follow.add_argument("--data", required=True, help="folder holding activity_docs, and activities and athletes before the first event")
    follow.add_argument("--state", required=True, help="folder for the current tables")
    follow.add_argument("--master", default=None, help="Spark master; leave unset on a cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "coverage":
        write_coverage(spark, args.data, args.out)
    elif args.command == "land":
        start_request_stream(spark, args.requests, args.out).awaitTermination()
    elif args.command == "follow":
        documents, activities, athletes = (scan_table(spark, args.data, n) for n in ("activity_docs", "activities", "athletes"))
        start_change_stream(spark, table_path(args.log, "webhook_events"), documents, args.state, activities, athletes).awaitTermination()
    else:
        catch_up(spark, args.data, args.log, args.out, datetime.now(timezone.utc))


if __name__ == "__main__":
    main()
