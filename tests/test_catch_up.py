"""Bringing the service up to date in one run, and again without news."""

import os

import pytest
from pyspark.sql import functions as F
from trailcover.plans import jobs, service


def test_catch_up_stores_a_whole_snapshot(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    processed = service.catch_up(spark, root, root, first)
    read = lambda folder, name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

    assert processed.count() == processed.select("activity_id", "route_id").distinct().count() > 0
    # Every remaining activity meets every route exactly once, and all are done.
    pairs = read(first, "processing")
    assert pairs.where("NOT processed OR processing_started_at IS NULL").isEmpty()
    grid = read(first, "activities").count() * read(first, "routes").count()
    assert pairs.count() == pairs.select("activity_id", "route_id").distinct().count() == grid

    stats = lambda df: {(r.athlete_id, r.route_id): r.covered_length for r in df.collect()}
    got = stats(read(first, "route_stats"))
    assert got == pytest.approx(stats(jobs.end_to_end_coverage(spark, root)), abs=1e-6)
    assert not read(first, "rejected_events").where(F.col("reason") == "malformed").isEmpty()

    # Nothing new: nothing to process, and nothing changes.
    assert service.catch_up(spark, first, root, second).isEmpty()
    assert stats(read(second, "route_stats")) == pytest.approx(got, abs=1e-9)
    assert read(second, "route_sections").count() == read(first, "route_sections").count()
