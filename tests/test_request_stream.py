"""Requests get the same numbers however their files are divided into micro-batches."""

import json
import os
import time

from trailcover.sources.tables import scan_table
from trailcover.streaming.requests_stream import start_request_stream

# Made-up requests, some of them damaged.
FILES = [['{"object_id": 1}', "", "two\nlines\r\n and a tab\t"], [], ["{broken", "same", "same", " café \U0001f6b4 "], ["x" * 50 + str(i) for i in range(400)]]
WANT = list(enumerate((body for bodies in FILES for body in bodies), 1))


def land(folder, i: int) -> None:
    folder.mkdir(exist_ok=True)
    path = folder / f"{9 - i}.json"
    path.write_text("".join(json.dumps({"body": body}, ensure_ascii=False) + "\n" for body in FILES[i]))
    os.utime(path, (time.time() - 100 + i,) * 2)


def numbered(spark, out) -> list:
    return sorted((r.seq, r.body) for r in scan_table(spark, str(out), "webhook_events").collect())


def test_one_batch_with_split_files(spark, tmp_path):
    for i in range(len(FILES)):
        land(tmp_path / "in", i)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        start_request_stream(spark, str(tmp_path / "in"), str(tmp_path / "out")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert numbered(spark, tmp_path / "out") == WANT


def test_restarts_and_repeated_batches(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    run = lambda: start_request_stream(spark, str(source), str(out), max_files_per_trigger=1).awaitTermination()
    for i in range(3):
        land(source, i)
    run()
    # As if the job had stopped before it noted the end of its last batch, and once before it stored that batch.
    noted = ["_stream/commits/2", "_stream/commits/.2.crc"]
    for lost in (noted, [*noted, "_commits/c=000000000002"]):
        for name in lost:
            (out / name).rename(tmp_path / f"lost-{len(lost)}-{os.path.basename(name)}")
        run()
    land(source, 3)
    run()
    assert numbered(spark, out) == WANT


def test_lines_that_are_no_requests(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text('not json\n{"body": "fine"}\n{"other_field": 1}\n')
    start_request_stream(spark, str(tmp_path / "in"), str(tmp_path / "out")).awaitTermination()
    assert numbered(spark, tmp_path / "out") == [(1, "not json"), (2, "fine"), (3, "")]
