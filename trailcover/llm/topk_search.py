"""Exact top-k search by inner product over integer vectors, term at a time.

Every vector component is a term with an integer weight, floor(scale * x).
Candidates are dealt into blocks of bounded size.  In a block each term has a
list of the candidates in which its weight is not zero; a query scatters its
own weights along those lists into a dense array of scores, of which the k
best are selected.  The best of all blocks are then merged.

Vectors that are null, empty or hold null or non-finite components take no
part.  Of vectors of different lengths the missing components count as zero.
Equal scores rank by the smaller candidate id.  A query is not matched with
rows of its own id; if an id is repeated with other components, each of its
rows is a query.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
SCALE = 1024
MOST_TASKS = 100_000


def term_weights(vectors: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """(id, weights) of the vectors that can be searched."""
    bad = F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.size(vector_column) > 0).where(~bad)
            .select(F.col(id_column).cast("long").alias("id"),
                    F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("weights")))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of weights with one length, filled up with zeros."""
    rows = [np.asarray(x.values) for x in lists]
    out = np.zeros((len(rows), width), np.int64)
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
                 ) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its position and the ids and scores of its best candidates in the block."""
    postings = []
    for column in np.ascontiguousarray(candidates.T):
        where = np.flatnonzero(column)
        postings.append((slice(None), column) if len(where) == len(column) else (where, column[where]))
    found = []
    for q, (own, weights) in enumerate(zip(query_ids, queries)):
        scores = np.zeros(len(ids), np.int64)
        for term in np.flatnonzero(weights):
            where, posting = postings[term]
            scores[where] += weights[term] * posting
        others = np.flatnonzero(ids != own)
        if len(others) > k:
            least = np.partition(scores[others], len(others) - k)[len(others) - k]
            others = others[scores[others] >= least]
        best = others[np.lexsort((ids[others], -scores[others]))[:k]]
        found.append((q, ids[best], scores[best]))
    return found


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id",
                vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The ``k`` best candidates of every row that ``is_query`` selects: query_id, rank, vec_id, score."""
    candidates = term_weights(vectors, id_column, vector_column, scale)
    queries = term_weights(vectors.where(is_query), id_column, vector_column, scale).distinct()
    n = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, parts = math.ceil(n[0] / BLOCK_ROWS) or 1, math.ceil(n[1] / QUERY_ROWS) or 1
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Few bytes are much work here, so the partitions are not left to their size.
    spread = lambda rows: rows.repartition(min(blocks * parts, MOST_TASKS), "block", "part").groupBy("block", "part")
    left = spread(candidates.select("*", deal(blocks).alias("block"), every(parts).alias("part")))
    right = spread(queries.select("*", deal(parts).alias("part"), every(blocks).alias("block")))

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "query": [], "vec_id": [], "score": []}
        if len(block) and len(asked):
            width = max(max(len(x) for x in t.column("weights")) for t in (block, asked))
            weights = _matrix(asked.column("weights"), width)
            ids = asked.column("id").to_numpy()
            for q, best, scores in search_block(ids, weights, block.column("id").to_numpy(),
                                                _matrix(block.column("weights"), width), k):
                out["query_id"].append(np.full(len(best), ids[q]))
                # Tells apart the queries that share an id.
                out["query"].append(np.full(len(best), zlib.crc32(weights[q].tobytes())))
                out["vec_id"].append(best)
                out["score"].append(scores)
        return pa.table({c: pa.array(np.concatenate(v) if v else [], pa.int64()) for c, v in out.items()})

    found = left.cogroup(right).applyInArrow(search, "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
