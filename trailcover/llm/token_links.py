"""Aligning the tokens of two tokenizers, and counting which tokens go together.

Every text is encoded with a byte-level pair vocabulary (A) and a piece
vocabulary (B), with a space before it.  Places where tokens of both end cut the
text into groups; tokens whose bytes overlap are linked.  How good a link is
shows in the number of documents of the whole corpus that hold the same pair.

The counts come from an inverted index.  Documents are numbered within blocks.
For each pair and block there is a bitmap of documents for every binary digit of
the number of links (its planes), of which only the words that are not zero are
stored.  The planes OR-merged and counted give documents; weighted with their
digits they give links.  After summing over blocks each posting returns its
pair's count to the documents of its block.

Each row is a document of its own, also if rows repeat.  A null or empty text,
and one that either vocabulary does not give back exactly, has no tokens: its
counts are 0 and its groups are empty.  ``ALIGNED`` names the new columns; a
column of ``documents`` with such a name is dropped, and so is the text.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trailcover.functions.frames import materialize
from trailcover.llm.byte_pairs import PairEncoder, PairVocabulary, read_vocabulary
from trailcover.llm.samples import schema_with
from trailcover.llm.words import join_spans, text_slices

ALIGNED = ["n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
# A block ends with so many documents or links.
BLOCK_DOCUMENTS = 1024
BLOCK_LINKS = 1 << 21
PLANE_WORDS = BLOCK_DOCUMENTS // 64
SEPARATORS = [",", "|", ";", ""]
PAIR = 1 << 24

# Rows of documents have a number within the block; rows of pairs have their planes.
DOCUMENT = "slot int, n_a long, n_b long, n_groups long, n_links long, groups string"
POSTING = "a int, b int, documents int, links long, places array<int>, words array<long>"


class TokenBytes(NamedTuple):
    """The bytes ``text[start:start + length]`` of every id."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray


def piece_bytes(model: bytes) -> TokenBytes:
    from sentencepiece import sentencepiece_model_pb2 as proto

    parsed = proto.ModelProto()
    parsed.ParseFromString(model)
    byte = proto.ModelProto.SentencePiece.BYTE
    texts = [bytes([int(p.piece[3:-1], 16)]) if p.type == byte else p.piece.replace("▁", " ").encode() for p in parsed.pieces]
    length = np.array([len(t) for t in texts], np.int64)
    return TokenBytes(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(length) - length, length)


class Links(NamedTuple):
    """Links of a slice of texts: the text and both ids of each, in order, and the counts and groups of every text."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    counts: list[np.ndarray]
    groups: pa.Array


def link_tokens(ids: list[np.ndarray], sizes: list[np.ndarray], lengths: list[np.ndarray]) -> Links:
    """Link the tokens of texts that are encoded in two ways.

    ``ids`` are all tokens of each side, ``sizes`` how many each text has, ``lengths`` the bytes of each id.
    """
    end = [np.cumsum(length[i]) for i, length in zip(ids, lengths)]
    # Whether a token of each side ends at a byte, and how many have ended before it.
    ends_at = np.zeros((2, int(end[0][-1]) + 1 if len(end[0]) else 1), bool)
    for side, places in zip(ends_at, end):
        side[places] = True
    before = [np.cumsum(side, dtype=np.int32) - side for side in ends_at]
    # Between two neighbouring ends there is one token of each side; every link has one such stretch.
    ends, both = np.flatnonzero(ends_at[0] | ends_at[1]), ends_at[0] & ends_at[1]
    text_end = np.concatenate(([0], end[0]))[np.cumsum(sizes[0])]
    is_last = np.zeros(len(both), bool)
    is_last[text_end] = True

    # Groups as text: tokens of A, then those of B.  Each token brings the separator behind it.
    group = np.cumsum(both, dtype=np.int32) - both
    order = np.argsort(np.concatenate((2 * group[end[0]], 2 * group[end[1]] + 1)), kind="stable")
    mark = np.concatenate((both[end[0]].astype(np.int8), both[end[1]] * (2 + is_last[end[1]].astype(np.int8))))[order]
    tokens = pc.binary_join_element_wise(pa.array(np.concatenate(ids)[order]).cast(pa.string()), pa.array(SEPARATORS).take(pa.array(mark)), "")
    cuts = np.concatenate(([0], np.cumsum(sizes[0] + sizes[1])))
    groups = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), tokens), "")

    # A text without tokens ends where the one before ends, and gets nothing.
    per_text = lambda places: np.diff(np.searchsorted(places, text_end, side="right"), prepend=0)
    counts = [*sizes, per_text(np.flatnonzero(both)), per_text(ends)]
    return Links(np.repeat(np.arange(len(text_end)), counts[3]), ids[0][before[0][ends]], ids[1][before[1][ends]], counts, groups)


def postings(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[pa.Array]:
    """The columns of ``POSTING`` for the links of a block; ``text`` is the document's number in it."""
    key, times = np.unique((a * PAIR + b) * BLOCK_DOCUMENTS + text, return_counts=True)
    pair, slot = key // BLOCK_DOCUMENTS, key % BLOCK_DOCUMENTS
    word, bit = [], []
    for plane in range(int(times.max(initial=0)).bit_length()):
        there = (times >> plane) & 1 == 1
        word.append((pair[there], plane * PLANE_WORDS + slot[there] // 64))
        bit.append(np.uint64(1) << (slot[there] % 64).astype(np.uint64))
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    if not len(first):
        return [pa.array([], f) for f in (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))]
    owner, place = (np.concatenate(x) for x in zip(*word))
    order = np.lexsort((place, owner))
    owner, place, bit = owner[order], place[order], np.concatenate(bit)[order]
    start = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(place, prepend=-1) != 0))
    words = np.bitwise_or.reduceat(bit, start).view(np.int64)
    cuts = pa.array(np.append(np.searchsorted(owner[start], pair[first]), len(start)), pa.int32())
    return [pa.array(pair[first] // PAIR, pa.int32()), pa.array(pair[first] % PAIR, pa.int32()),
            pa.array(np.diff(np.append(first, len(pair))), pa.int32()), pa.array(np.add.reduceat(times, first), pa.int64()),
            pa.ListArray.from_arrays(cuts, pa.array(place[start], pa.int32())), pa.ListArray.from_arrays(cuts, pa.array(words))]


class _Aligner:
    """Encodes slices of texts on both sides and links them."""

    def __init__(self, path: str, vocabulary: PairVocabulary, model: bytes, pieces: TokenBytes):
        import sentencepiece

        self.bytes = [TokenBytes(vocabulary.text, vocabulary.text_start, vocabulary.text_length), pieces]
        self.pairs = PairEncoder.of_worker(vocabulary, path, added=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def links(self, texts: pa.Array) -> Links:
        texts = [t or "" for t in texts.to_pylist()]
        spaced = [" " + t if t else "" for t in texts]
        # The piece vocabulary puts the space before a text itself.
        ids = [self.pairs.encode(spaced), pa.array(self.pieces.encode(texts, num_threads=1), pa.list_(pa.int32()))]
        whole, want = np.ones(len(texts), bool), pa.array([t.encode() for t in spaced], pa.large_binary())
        for side, token in zip(ids, self.bytes):
            whole &= pc.equal(join_spans(side, *token), want).to_numpy(zero_copy_only=False)
        ids = [side if whole.all() else side.filter(pa.array(whole)) for side in ids]
        sizes = [np.zeros(len(texts), np.int64) for _ in ids]
        for size, side in zip(sizes, ids):
            size[whole] = pc.list_value_length(side).to_numpy()
        return link_tokens([side.flatten().to_numpy().astype(np.int64) for side in ids], sizes, [token.length for token in self.bytes])


def _align_batches(batches, aligner: _Aligner, schema: pa.Schema):
    """Rows of documents as they come, and after each block the rows of its pairs."""
    task, block, used, held = TaskContext.get().partitionId(), 0, 0, []

    def rows(n: int, columns: dict) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(n, (task << 32) + block))
        return pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema],
                                          schema=schema)

    def pairs():
        found = postings(*(np.concatenate(x) for x in zip(*held)))
        return rows(len(found[0]), dict(zip(schema.names[-6:], found)))

    for batch in text_slices(batches):
        for part in (batch.slice(i, BLOCK_DOCUMENTS) for i in range(0, batch.num_rows, BLOCK_DOCUMENTS)):
            if held and (used + part.num_rows > BLOCK_DOCUMENTS or sum(len(x[0]) for x in held) > BLOCK_LINKS):
                yield pairs()
                block, used, held = block + 1, 0, []
            found = aligner.links(part.column("text"))
            slots = used + np.arange(part.num_rows)
            values = [pa.array(slots), *map(pa.array, found.counts), found.groups]
            yield rows(part.num_rows, {"document": part.column("document")} | dict(zip(schema.names[2:8], values)))
            held.append((used + found.text, found.a, found.b))
            used += part.num_rows
    if held:
        yield pairs()


def align_tokens(documents: DataFrame, pair_path: str, piece_path: str) -> DataFrame:
    """Tokens of each document with their groups, and the postings of its block, for ``count_links``.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of A and B in each group.  It may
    be replaced, say by a digest, before the links are counted.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    with open(piece_path, "rb") as file:
        model = file.read()
    shared = documents.sparkSession.sparkContext.broadcast((read_vocabulary(pair_path), model, piece_bytes(model)))
    kept = [c for c in documents.columns if c not in ("text", *ALIGNED)]
    rows = documents.select(F.struct(*kept).alias("document"), "text")
    schema = StructType([*StructType.fromDDL("block long").fields, StructField("document", rows.schema["document"].dataType),
                         *StructType.fromDDL(DOCUMENT).fields, *StructType.fromDDL(POSTING).fields])
    arrow = to_arrow_schema(schema)
    return rows.mapInArrow(lambda batches: _align_batches(batches, _Aligner(pair_path, *shared.value), arrow), schema)


def _return_scores(documents: pa.Table, scored: pa.Table) -> pa.Table:
    """Add up for each document of a block what the postings of its pairs return."""
    total, best = np.zeros(BLOCK_DOCUMENTS, np.int64), np.zeros(BLOCK_DOCUMENTS, np.int64)
    for batch in scored.to_batches():
        count, top = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("count", "best"))
        places, words = (batch.column(c) for c in ("places", "words"))
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(places).to_numpy(zero_copy_only=False))
        place, words = places.flatten().to_numpy(), np.ascontiguousarray(words.flatten().to_numpy())
        word, bit = np.nonzero(np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        slot, times = place[word] % PLANE_WORDS * 64 + bit, np.int64(1) << (place[word] // PLANE_WORDS).astype(np.int64)
        np.add.at(total, slot, times * count[row[word]])
        np.add.at(best, slot, times * top[row[word]])
    slot = documents.column("slot").to_numpy()
    found = documents.append_column("n_best", pa.array(best[slot])).append_column("count_sum", pa.array(total[slot]))
    return found


def count_links(aligned: DataFrame) -> DataFrame:
    """The documents with the columns ``ALIGNED``.

    ``count_sum`` adds up the counts of a document's links, a count being the number
    of documents that hold the pair; ``n_best`` is how many links have the highest
    count of their token of A.
    """
    # Stored once, so that documents and postings agree on the blocks.
    aligned = materialize(aligned)
    found = aligned.where("a IS NOT NULL")
    counts = found.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    # A token of A meets at most as many tokens as B has.
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))
    scored = found.select("block", "a", "b", "places", "words").join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "places", "words", "count", "best")
    documents = aligned.where("slot IS NOT NULL").select("block", "slot", "document", *ALIGNED[:5])
    together = documents.groupBy("block").cogroup(scored.groupBy("of_block"))
    return together.applyInArrow(_return_scores, schema_with(documents, "n_best long, count_sum long")).select("document.*", *ALIGNED)
