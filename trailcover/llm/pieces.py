"""Encoding texts into subword pieces and decoding them, by the unigram model.

A text is cut into the sequence of pieces with the highest total log score
(Viterbi).  The pieces stand in a double-array trie over UTF-8 bytes, and all
distinct words of a batch are walked and solved together in numpy.  White
space is kept: a space is the marker that starts a piece, and one is put
before the text.  A character that no piece spells is written as its bytes.

A null text gives null pieces and an empty one none.  Decoding gives back
every text exactly, except that the marker character U+2581 itself becomes a
space.  Ids outside the vocabulary and control pieces decode to nothing, and
bytes that are not UTF-8 to U+FFFD.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trailcover.llm.samples import schema_with
from trailcover.llm.words import gather_runs, join_texts, list_slices, span_hash, text_bytes, text_slices

MARKER = "▁"
SPACE = 0x20
# Kinds of pieces in a model file.
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
BPE_MODEL = 2
# A search over new words takes some 250 bytes of memory for each byte of text.
SLICE_BYTES = 1 << 19
# What a character without a piece costs beyond the rarest piece.
UNKNOWN_PENALTY = 10.0


class PieceModel(NamedTuple):
    """A vocabulary as a double-array trie, with scores and the bytes of each piece."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    byte_ids: np.ndarray
    text: np.ndarray
    text_start: np.ndarray
    text_length: np.ndarray
    splits: bool


@functools.lru_cache(maxsize=4)
def read_model(path: str) -> PieceModel:
    """Load a model file.

    Scores of a merge-based vocabulary are merge ranks, not log probabilities;
    they become those of a Zipf distribution over the ranks.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    scores = np.array([p.score for p in model.pieces])
    kinds = np.array([p.type for p in model.pieces])
    if model.trainer_spec.model_type == BPE_MODEL:
        scores = zipf_scores(scores, kinds)
    return build_model([p.piece for p in model.pieces], scores, kinds)


def zipf_scores(scores: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Log probabilities by rank for pieces ordered by score."""
    normal = kinds == NORMAL
    rank = np.empty(normal.sum())
    rank[np.argsort(-scores[normal], kind="stable")] = np.arange(1, normal.sum() + 1)
    out = np.zeros(len(scores))
    out[normal] = -np.log(rank) - np.log(np.sum(1 / rank))
    return out


def build_model(pieces: list[str], scores: np.ndarray, kinds: np.ndarray) -> PieceModel:
    """Build the trie of the normal pieces; byte pieces are named ``<0xNN>``."""
    texts = [b""] * len(pieces)
    byte_ids = np.full(256, -1)
    tree: list[dict[int, int]] = [{}]
    ends: dict[int, int] = {}
    for i, (piece, kind) in enumerate(zip(pieces, kinds)):
        if kind == BYTE:
            texts[i] = bytes([int(piece[1:-1], 16)])
            byte_ids[texts[i][0]] = i
        elif kind in (NORMAL, USER_DEFINED):
            texts[i] = piece.replace(MARKER, " ").encode()
            node = 0
            for c in texts[i]:
                if c not in tree[node]:
                    tree[node][c] = len(tree)
                    tree.append({})
                node = tree[node][c]
            ends[node] = i
    base, check, index = _double_array(tree)
    piece_at = np.full(len(base), -1)
    for node, i in ends.items():
        piece_at[index[node]] = i
    length = np.array([len(t) for t in texts])
    # A word can be solved by itself if spaces occur only at the start of pieces.
    splits = all(b" " not in t.lstrip(b" ") for i, t in enumerate(texts) if kinds[i] != BYTE)
    return PieceModel(base, check, piece_at, np.asarray(scores, float), byte_ids,
                      np.frombuffer(b"".join(texts), np.uint8), np.cumsum(length) - length, length, splits)


def _double_array(tree: list[dict[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place a trie in two arrays: child ``c`` of ``s`` is at ``base[s] + c`` and has ``s`` in ``check``."""
    used = bytearray(4 * len(tree) + 1024)
    start, lowest = np.zeros(len(tree), int), 1
    # Nodes with many children first, while there is room; later ones fill the gaps.
    for node in sorted(range(len(tree)), key=lambda n: -len(tree[n])):
        codes = sorted(tree[node])
        if not codes:
            break
        lowest = slot = used.find(0, lowest)
        while slot <= codes[0] or any(used[slot - codes[0] + c] for c in codes):
            slot = used.find(0, slot + 1)
        start[node] = slot - codes[0]
        for c in codes:
            used[start[node] + c] = 1
    index = np.zeros(len(tree), int)
    base, check = np.zeros(len(used) + 256, int), np.full(len(used) + 256, -1)
    order = [0]
    for node in order:
        base[index[node]] = start[node]
        for c, child in tree[node].items():
            index[child] = start[node] + c
            check[index[child]] = index[node]
            order.append(child)
    return base, check, index


def best_pieces(model: PieceModel, data: np.ndarray, start: np.ndarray, end: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
    """The best pieces of each byte span, concatenated, and how many each span has."""
    size = end - start
    flat = gather_runs(data, start, size)
    first = np.cumsum(size) - size
    # Positions in one array; a span of n bytes has n + 1 of them.
    node0 = first + np.arange(len(size))
    offset = np.arange(len(flat)) - np.repeat(first, size)
    place = offset + np.repeat(node0, size)
    left = np.repeat(size, size) - offset
    begins = np.flatnonzero((flat & 0xC0) != 0x80)
    width = np.diff(np.append(begins, len(flat)))
    width = np.minimum(width, left[begins])

    # All pieces that start at any character, found one byte further at a time.
    at, state, depth = begins, np.zeros(len(begins), int), 0
    spelled = np.zeros(len(begins), bool)
    who = np.arange(len(begins))
    found: list[tuple] = []
    while len(at):
        target = model.base[state] + flat[at + depth]
        ok = model.check[target] == state
        at, state, who, depth = at[ok], target[ok], who[ok], depth + 1
        piece = model.piece[state]
        hit = piece >= 0
        found.append((at[hit], np.full(hit.sum(), depth), piece[hit]))
        spelled[who[hit & (width[who] == depth)]] = True
        more = left[at] > depth
        at, state, who = at[more], state[more], who[more]
    unknown = ~spelled
    found.append((begins[unknown], width[unknown], np.full(unknown.sum(), -1)))
    at, length, piece = (np.concatenate(x) for x in zip(*found))
    worst = model.score[model.piece[model.piece >= 0]].min() if (model.piece >= 0).any() else 0.0
    score = np.where(piece >= 0, model.score[piece], worst - UNKNOWN_PENALTY)

    # Pieces in order of their start within the span; each round extends all spans.
    order = np.argsort(offset[at], kind="stable")
    at, length, piece, score = at[order], length[order], piece[order], score[order]
    source, target = place[at], place[at] + length
    best = np.full(len(flat) + len(size), -np.inf)
    best[node0] = 0
    back = np.full(len(best), -1)
    rounds = np.flatnonzero(np.diff(offset[at], prepend=-1, append=-1))
    for a, b in zip(rounds[:-1], rounds[1:]):
        total = best[source[a:b]] + score[a:b]
        better = total > best[target[a:b]]
        best[target[a:b][better]] = total[better]
        back[target[a:b][better]] = np.arange(a, b)[better]

    # Walk back from the ends; pieces come last to first.
    span, here, taken = np.arange(len(size)), node0 + size, []
    while True:
        going = here > node0[span]
        span, here = span[going], here[going]
        if not len(span):
            break
        edge = back[here]
        taken.append((span, edge))
        here = source[edge]
    if not taken:
        return np.zeros(0, int), np.zeros(len(size), int)
    steps = np.repeat(np.arange(len(taken)), [len(s) for s, _ in taken])
    span, edge = (np.concatenate(x) for x in zip(*taken))
    order = np.lexsort((-steps, span))
    span, edge = span[order], edge[order]
    # Characters without a piece become their bytes.
    ids, runs = piece[edge], np.where(piece[edge] >= 0, 1, length[edge])
    out = np.repeat(ids, runs)
    out[out < 0] = model.byte_ids[gather_runs(flat, at[edge][ids < 0], runs[ids < 0])]
    return out, np.bincount(span, weights=runs, minlength=len(size)).astype(int)


class SolvedWords:
    """Pieces of words met before, by word hash; started afresh when it has grown large."""

    def __init__(self, model: PieceModel, most: int = 500_000):
        self.model, self.most = model, most
        self.clear()

    def clear(self) -> None:
        self.hash = np.zeros(0, np.uint64)
        self.begin = self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def look_up(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the pieces of each distinct word begin, and how many there are."""
        if len(self.hash) > self.most:
            self.clear()
        new = ~np.isin(hashes, self.hash, assume_unique=True)
        ids, count = best_pieces(self.model, data, start[new], end[new])
        at = np.searchsorted(self.hash, hashes[new])
        self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.hash = np.insert(self.hash, at, hashes[new])
        self.ids = np.concatenate((self.ids, ids.astype(np.int32)))
        at = np.searchsorted(self.hash, hashes)
        return self.begin[at], self.count[at]


def encode_batch(solved: SolvedWords, texts: pa.Array) -> pa.Array:
    """Piece ids of each text; every distinct word is solved once."""
    model = solved.model
    marked = pc.replace_substring(texts.cast(pa.large_string()), MARKER, " ")
    text = lambda x: pa.scalar(x, pa.large_string())
    marked = pc.if_else(pc.equal(marked, text("")), text(""), pc.binary_join_element_wise(text(""), marked, text(" ")))
    data, offsets = text_bytes(marked)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    if model.splits:
        space = data == SPACE
        edge[1:-1] |= space[1:] & ~space[:-1]
    edge[len(data)] = False
    start = np.flatnonzero(edge)
    end = np.append(start[1:], len(data))[: len(start)]
    words, first, which = np.unique(span_hash(data, start, end), return_index=True, return_inverse=True)
    begin, count = solved.look_up(words, data, start[first], end[first])
    out = gather_runs(solved.ids, begin[which], count[which])
    ends = np.concatenate(([0], np.cumsum(count[which])))[np.searchsorted(start, offsets)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(out, pa.int32()),
                                    mask=texts.is_null())


def decode_batch(model: PieceModel, ids: pa.Array) -> pa.Array:
    """The text of each list of piece ids."""
    texts = join_texts(ids, model.text, model.text_start, model.text_length)
    return pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts).cast(pa.string())


def encode_pieces(documents: DataFrame, model_path: str, column: str = "text", out: str = "piece_ids") -> DataFrame:
    """``documents`` with the piece ids of ``column`` in the new column ``out``."""
    model = documents.sparkSession.sparkContext.broadcast(read_model(model_path))

    def encode(batches):
        solved = SolvedWords(model.value)
        for batch in text_slices(batches, column, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, encode_batch(solved, batch.column(column))],
                                             [*batch.schema.names, out])

    documents = documents.drop(out)
    return documents.mapInArrow(encode, schema_with(documents, f"`{out}` array<int>"))


def decode_pieces(encoded: DataFrame, model_path: str, column: str = "piece_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the ids in ``column`` stand for in the new column ``out``."""
    model = encoded.sparkSession.sparkContext.broadcast(read_model(model_path))

    def decode(batches):
        for batch in list_slices(batches, column):
            yield pa.RecordBatch.from_arrays([*batch.columns, decode_batch(model.value, batch.column(column))],
                                             [*batch.schema.names, out])

    encoded = encoded.drop(out)
    return encoded.mapInArrow(decode, schema_with(encoded, f"`{out}` string"))
