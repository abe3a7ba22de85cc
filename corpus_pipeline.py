"""Cleaning a corpus of documents, stage by stage, up to subword pieces.

Each stage takes (spark, docs, data_dir) and returns what it keeps of ``docs``.
``run`` applies them to the table ``documents``; every result is stored as
Parquet and read again, so a failed stage does not repeat those before it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize
from trailcover.llm import decontaminate, jaccard_join, pieces, secret_scan, toxicity
from trailcover.llm.queries import TOXIC_FROM, piece_model_path, read_table
from trailcover.llm.samples import free_name
from trailcover.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject; it learns from all labels."""
    network = toxicity.learn_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    score = free_name(docs, "toxicity")
    return toxicity.score_toxicity(docs, network, out=score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8): that with the smallest id.

    Rows count as documents of their own, also if their ids are equal or null; a
    row without an id stays only if no other of its group has one.
    """
    row = free_name(docs, "row")
    # Stored, as the numbers may differ each time they are computed.
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()))
    groups = jaccard_join.near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), size=5, threshold=80)
    members = rows.select(row, F.col("doc_id").alias("id")).join(groups.withColumnRenamed("doc_id", row), row)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", row)).alias("first"))
    return rows.join(first.select(F.col("first")[row].alias(row)), row, "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items; those that are mostly such passages go."""
    return with_length(decontaminate.remove_contamination(docs, read_table(spark, data_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    masked = secret_scan.scan_secrets(docs, out=free_name(docs, "secrets"), mask=True)
    return with_length(masked.select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their piece ids."""
    return pieces.encode_pieces(docs, piece_model_path())


def with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, counted again."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    folder = os.path.join(ensure_checkpoint_dir(spark), "corpus", uuid.uuid4().hex)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
