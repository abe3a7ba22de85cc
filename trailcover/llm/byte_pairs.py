"""Encoding texts with a byte-level pair vocabulary, and decoding them.

A text is cut into words by a fixed pattern, and the bytes of a word are merged
pair by pair in the order of the vocabulary's merges.  All new words of a slice
of texts are merged together: an index maps each pair to every position where
it occurs, the ranks that are present are applied in ascending order, and each
merge files the pairs that it makes with its neighbours.  Merged words are kept
for later texts.

The result is that of the ``tokenizers`` library without special tokens put
around the text.  The strings of added tokens, such as ``<|endoftext|>``, count
as these tokens unless ``added`` is false.  A null or empty text gives no ids.
Decoding gives back every text exactly; unknown ids and nulls stand for nothing,
and bytes that are not UTF-8 for U+FFFD.  A column of the output's name is
replaced; all other columns and repeated rows stay.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import unicodedata
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from trailcover.llm.samples import schema_with
from trailcover.llm.words import join_texts, list_slices, text_slices

# How a text is cut into words: English endings, letters, digits and signs with the space before them, and white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Larger than any id, so that a pair of ids is one number.
PAIR = 1 << 24
END = -1
# Known words take some 25 bytes of memory for each byte of theirs.
CACHED_BYTES = 6 << 20


class PairVocabulary(NamedTuple):
    """Merges (left, right, result) by rank, the same as sorted pairs, the id of each single byte, and the bytes of every token."""

    merges: list[tuple[int, int, int]]
    pairs: np.ndarray
    pair_rank: np.ndarray
    byte_ids: np.ndarray
    added: dict[str, int]
    text: np.ndarray
    text_start: np.ndarray
    text_length: np.ndarray


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Printable bytes of Latin-1 stand for themselves, the others for the characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return {chr(b if b in own else next(spare)): b for b in range(256)}


@functools.lru_cache(maxsize=4)
def read_vocabulary(path: str) -> PairVocabulary:
    """Load a vocabulary file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
    return build_vocabulary(content["model"]["vocab"], merges, {t["content"]: t["id"] for t in content["added_tokens"]})


def build_vocabulary(ids: dict[str, int], merges: list[list[str]], added: dict[str, int]) -> PairVocabulary:
    """``ids`` and ``merges`` name tokens by characters that stand for bytes; ``added`` has plain strings."""
    byte_of = byte_characters()
    texts = {i: bytes(byte_of[c] for c in token) for token, i in ids.items()} | {i: t.encode() for t, i in added.items()}
    steps = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
    # Merging by rank is right if a token's parts are always made by earlier merges.
    newest = {new: n for n, (_, _, new) in enumerate(steps)}
    late = [n for n, (left, right, _) in enumerate(steps) if max(newest.get(left, -1), newest.get(right, -1)) >= n]
    if late:
        raise ValueError(f"{len(late)} merges come before a part of theirs is made, first merge {late[0]}")
    pairs = np.array([left * PAIR + right for left, right, _ in steps], np.int64)
    by_pair = np.argsort(pairs)
    in_order = [texts.get(i, b"") for i in range(max(texts, default=-1) + 1)]
    length = np.array([len(t) for t in in_order], np.int64)
    byte_ids = np.zeros(256, np.int64)
    byte_ids[list(byte_of.values())] = [ids[c] for c in byte_of]
    return PairVocabulary(steps, pairs[by_pair], by_pair, byte_ids, added, np.frombuffer(b"".join(in_order), np.uint8),
                          np.cumsum(length) - length, length)


def pair_places(vocabulary: PairVocabulary, symbol: np.ndarray) -> dict[int, list[int]]:
    """Where each pair with a merge occurs in a row of symbols, by the merge's rank."""
    pairs, rank_of = vocabulary.pairs, vocabulary.pair_rank
    found = symbol[:-1] * PAIR + symbol[1:]
    at = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
    place = np.flatnonzero(pairs[at] == found) if len(pairs) else at[:0]
    rank = rank_of[at[place]]
    order = np.argsort(rank, kind="stable")
    rank, place = rank[order], place[order].tolist()
    first = np.flatnonzero(np.diff(rank, prepend=-1))
    return {r: place[a:b] for r, a, b in zip(rank[first].tolist(), first.tolist(), [*first[1:].tolist(), len(place)])}


def merge_words(vocabulary: PairVocabulary, rank_of: dict[int, int], words: list[bytes]) -> list[bytes]:
    """The ids of each word as 32-bit numbers; ``rank_of`` holds the vocabulary's pairs."""
    # All words in one row of symbols, each with an end mark.
    ends = np.cumsum([len(w) for w in words], dtype=np.int64)
    row = np.insert(vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)], ends, END)
    where = pair_places(vocabulary, row)
    symbol, after, before = row.tolist(), list(range(1, len(row) + 1)), list(range(-1, len(row) - 1))
    active = list(where)
    heapify(active)
    while active:
        rank = heappop(active)
        left, right, new = vocabulary.merges[rank]
        places = where.pop(rank)
        if left == right:
            # Of overlapping pairs the first is merged.
            places.sort()
        for i in places:
            # An earlier merge may have taken either half.
            if symbol[i] != left or symbol[j := after[i]] != right:
                continue
            k, h = after[j], before[i]
            symbol[i], symbol[j], after[i], before[k] = new, END, k, i
            for at, pair in ((h, symbol[h] * PAIR + new), (i, new * PAIR + symbol[k])):
                if (next_rank := rank_of.get(pair)) is not None:
                    if next_rank in where:
                        where[next_rank].append(at)
                    else:
                        where[next_rank] = [at]
                        heappush(active, next_rank)

    row = np.array(symbol, np.int64)
    kept = np.flatnonzero(row != END)
    # The end mark of word n stands n places after its last byte.
    cuts = [0, *(4 * np.searchsorted(kept, ends + np.arange(len(ends)))).tolist()]
    ids = row[kept].astype(np.int32).tobytes()
    return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


def split_words(text: str) -> list[str]:
    """The words of a text.

    Libraries differ in whether newly defined characters are letters; texts with
    characters that Python does not know are cut by the ``tokenizers`` library.
    """
    if all(c < "\u0370" or unicodedata.category(c) != "Cn" for c in set(text)):
        return WORD.findall(text)
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


class PairEncoder:
    """Encodes texts; words met before are looked up, until they take up ``most`` bytes."""

    latest: tuple[tuple, PairEncoder] | None = None

    @classmethod
    def of_worker(cls, vocabulary: PairVocabulary, path: str, added: bool = True) -> PairEncoder:
        """The worker process's encoder, which knows the words of its earlier tasks."""
        if not cls.latest or cls.latest[0] != (path, added):
            cls.latest = (path, added), cls(vocabulary, added)
        return cls.latest[1]

    def __init__(self, vocabulary: PairVocabulary, added: bool = True, most: int = CACHED_BYTES):
        self.vocabulary, self.most, self.size = vocabulary, most, 0
        self.rank_of = dict(zip(vocabulary.pairs.tolist(), vocabulary.pair_rank.tolist()))
        self.known: dict[str | tuple, bytes] = {}
        self.added = vocabulary.added if added else {}
        # The longest of several that begin at one place counts.
        names = sorted(self.added, key=len, reverse=True)
        self.marks = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        parts = []
        for text in texts:
            pieces = self.marks.split(text or "") if self.marks else [text or ""]
            # Added tokens stand at the odd places; each is a word of its own.
            parts.append([w for i, p in enumerate(pieces) for w in ([(p,)] if i % 2 else split_words(p))])
        new = set().union(*parts) - self.known.keys()
        if self.size > self.most:
            self.known, self.size = {}, 0
            new = set().union(*parts)
        plain = [w for w in new if isinstance(w, str)]
        raw = [w.encode() for w in plain]
        self.known.update(zip(plain, merge_words(self.vocabulary, self.rank_of, raw)))
        self.known.update({w: np.int32(self.added[w[0]]).tobytes() for w in new if isinstance(w, tuple)})
        self.size += sum(map(len, raw))
        # Ids stay packed, so that no Python number is made for each token.
        ids = [b"".join(map(self.known.__getitem__, words)) for words in parts]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode_pairs(documents: DataFrame, path: str, column: str = "text", out: str = "token_ids", added: bool = True) -> DataFrame:
    """``documents`` with the token ids of ``column`` in the new column ``out``."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def encode(batches):
        encoder = PairEncoder.of_worker(vocabulary.value, path, added)
        for batch in text_slices(batches, column):
            ids = encoder.encode(batch.column(column).to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, out])

    documents = documents.drop(out) if out != column else documents
    return documents.mapInArrow(encode, schema_with(documents, f"`{out}` array<int>"))


def decode_pairs(encoded: DataFrame, path: str, column: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the ids in ``column`` stand for in the new column ``out``; null gives null."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(path)._replace(merges=[]))

    def decode(batches):
        for batch in list_slices(batches, column):
            v = vocabulary.value
            texts = join_texts(batch.column(column), v.text, v.text_start, v.text_length)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts.cast(pa.string())], [*batch.schema.names, out])

    encoded = encoded.drop(out)
    return encoded.mapInArrow(decode, schema_with(encoded, f"`{out}` string"))
