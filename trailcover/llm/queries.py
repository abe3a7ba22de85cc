"""Each operator applied to a folder of tables, as a function of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailcover.llm import (byte_pairs, decontaminate, html_text, jaccard_join, language_id, pieces, repeats, secret_scan,
                            token_links, topk_search, toxicity, warc)
from trailcover.session import ensure_checkpoint_dir
from trailcover.sources.tables import table_path

TOXIC_FROM = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
PAIR_VOCABULARY = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def piece_model_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def pair_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], PAIR_VOCABULARY)


def id_remainder(n: int) -> F.Column:
    """CRC-32 of the document id as text, modulo ``n``: the fold that a document belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the words inside them."""
    return decontaminate.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines and passages that earlier documents hold."""
    found = repeats.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed", "text")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = pieces.decode_pieces(pieces.encode_pieces(documents, piece_model_path()), piece_model_path())
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives, normalised to one member per record, and read back."""
    folder = os.path.join(ensure_checkpoint_dir(spark), "archives")
    return warc.store_and_read(read_table(spark, data_dir, "pages"), folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(3) == 1
    network = toxicity.learn_toxicity(documents, read_table(spark, data_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, network, out="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(count(k) for k in secret_scan.BASE_KINDS),
                        F.sha2(secret_scan.span_list("secrets", secret_scan.BASE_KINDS), 256).alias("base_sha256"),
                        secret_scan.span_list("secrets").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    found = html_text.extract_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(5) == 0
    model = language_id.learn_languages(documents.where(~held_out))
    return language_id.identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector."""
    return topk_search.exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def token_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of what they decode to."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = byte_pairs.encode_pairs(documents, pair_vocabulary_path()).drop("text")
    return byte_pairs.decode_pairs(coded, pair_vocabulary_path()).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their links are."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_links.align_tokens(documents, pair_vocabulary_path(), piece_model_path())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_links.count_links(aligned.withColumn("groups", digest)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
