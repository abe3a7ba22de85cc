"""Benchmark decontamination with a generalised suffix automaton over item words.

The automaton holds every word sequence of every benchmark item.  A document
is streamed through it word by word; after each word it knows the longest
item passage that ends there, so every occurrence of an item's window is
found in one pass over the document.  A window is ``window`` consecutive item
words; an item of fewer words, but not none, is one window as a whole.

Words are maximal runs of letters, digits and non-ASCII characters after
lower-casing A-Z.  Null and wordless texts have no words: such documents are
clean and such items match nothing.  Items that share an id count as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.llm.words import ALPHANUMERIC, read_words, text_slices

HIT_SCHEMA = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
              "contaminated boolean, hit_spans array<struct<start:int,end:int>>")
# Items are matched in groups so that one automaton's size is bounded.
GROUP_WORDS = 2_000_000


class ItemAutomaton:
    """Suffix automaton over several word sequences, with the items each window occurs in."""

    def __init__(self, items: list[tuple[str, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        for _, words in items:
            last = 0
            for w in words:
                last = self._extend(last, w)
        # Walking each item again finds the states of its windows.
        for item, words in items:
            state, matched = 0, 0
            for i, w in enumerate(words):
                state, matched = self.step(state, matched, w)
                if i + 1 >= window:
                    self.items.setdefault(self.cut(state, window), set()).add(item)
            if 0 < len(words) < window:
                self.whole.setdefault(state, set()).add((len(words), item))
        # A short item ends wherever a longer match has it as a suffix.
        self.short: dict[int, tuple] = {}
        if self.whole:
            for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
                found = self.short.get(self.link[state], ()) + tuple(sorted(self.whole.get(state, ())))
                if found:
                    self.short[state] = found

    def _extend(self, last: int, w: int) -> int:
        """Append word ``w`` after state ``last`` and return the state of the longer sequence."""
        known = self.next[last].get(w)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, w)
        new = self._state(self.length[last] + 1, {}, 0)
        p = last
        while p != -1 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p != -1:
            q = self.next[p][w]
            self.link[new] = q if self.length[q] == self.length[p] + 1 else self._split(p, q, w)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, p: int, q: int, w: int) -> int:
        """Give the shorter sequences of state ``q`` that extend ``p`` a state of their own."""
        clone = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = clone
        while p != -1 and self.next[p].get(w) == q:
            self.next[p][w] = clone
            p = self.link[p]
        return clone

    def step(self, state: int, matched: int, w: int) -> tuple[int, int]:
        """Read one word: the state and length of the longest passage that ends with it."""
        while state and w not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        following = self.next[state].get(w)
        return (following, matched + 1) if following is not None else (0, 0)

    def cut(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a longer match."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def scan(self, words: list[int], at: int, hit: np.ndarray, items: set[str]) -> None:
        """Mark in ``hit`` the words inside window occurrences; add the items found."""
        state = matched = 0
        for i, w in enumerate(words, at):
            state, matched = self.step(state, matched, w)
            if matched >= self.window:
                items |= self.items[self.cut(state, self.window)]
                hit[i - self.window + 1 : i + 1] = True
            if state in self.short:
                for length, item in self.short[state]:
                    if length <= matched:
                        items.add(item)
                        hit[i - length + 1 : i + 1] = True


def _item_groups(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items in groups of bounded size, streamed to the driver."""
    group, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        group.append((row[0] if row[0] is not None else "", row[1]))
        size += row[1].count(" ") + 1
        if size >= GROUP_WORDS:
            yield group
            group, size = [], 0
    if group:
        yield group


def build_automaton(items: list[tuple[str, str]], window: int) -> tuple[np.ndarray, ItemAutomaton, int]:
    """Known word hashes in order, the automaton over their positions, and the shortest window."""
    words = read_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
    known, ids = np.unique(words.hash, return_inverse=True)
    sequences = [(item, ids[a:b].tolist()) for (item, _), a, b in zip(items, words.first[:-1], words.first[1:])]
    lengths = [len(s) for _, s in sequences if s]
    return known, ItemAutomaton(sequences, window), min([window, *lengths])


def _known_runs(ids: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Runs of words that all occur in some item and are long enough for a window."""
    padded = np.concatenate(([False], ids >= 0, [False]))
    edges = np.flatnonzero(np.diff(padded.astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    keep = ends - starts >= shortest
    return zip(starts[keep].tolist(), ends[keep].tolist())


def _hit_spans(words, hit: np.ndarray, a: int, begin: int) -> list[dict]:
    """Code point spans of the runs of hit words, in the text that starts at byte ``begin``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0]))))
    if not len(edges):
        return []
    points = lambda to: int(np.count_nonzero((words.data[begin:to] & 0xC0) != 0x80))
    return [{"start": points(words.start[a + s]), "end": points(words.end[a + e - 1])}
            for s, e in zip(edges[::2], edges[1::2])]


def match_texts(groups: list, texts: pa.Array) -> list[dict]:
    """For each text its words, those inside windows, the matching items and the spans that are hit."""
    words = read_words(texts, ALPHANUMERIC)
    hits = np.zeros(len(words.hash), bool)
    found: list[set[str]] = [set() for _ in range(len(texts))]
    bounds = list(zip(words.first[:-1].tolist(), words.first[1:].tolist()))
    for group in groups:
        known, automaton, shortest = group.value
        if not len(known):
            continue
        at = np.minimum(np.searchsorted(known, words.hash), len(known) - 1)
        ids = np.where(known[at] == words.hash, at, -1)
        for row, (a, b) in enumerate(bounds):
            for s, e in _known_runs(ids[a:b], shortest):
                automaton.scan(ids[a + s : a + e].tolist(), a + s, hits, found[row])
    rows = []
    for row, (a, b) in enumerate(bounds):
        n = int(hits[a:b].sum())
        rows.append({"n_words": b - a, "n_hit": n, "n_items": len(found[row]),
                     "items_sha256": hashlib.sha256(",".join(sorted(found[row])).encode()).hexdigest(),
                     "contaminated": n > 0,
                     "hit_spans": _hit_spans(words, hits[a:b], a, int(words.text_start[row])) if n else []})
    return rows


def _broadcast_items(benchmark: DataFrame, window: int) -> list:
    context = benchmark.sparkSession.sparkContext
    return [context.broadcast(build_automaton(g, window)) for g in _item_groups(benchmark)]


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document the words inside item windows, the items they come from and their spans.

    ``items_sha256`` is the digest of the matching item ids, sorted as strings
    and joined by commas; it is the digest of the empty string for none.
    """
    groups = _broadcast_items(benchmark, window)

    def scan(batches):
        for batch in text_slices(batches):
            rows = match_texts(groups, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[k] for r in rows], t) for k, t in HIT_TYPES.items())],
                ["doc_id", *HIT_TYPES])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, HIT_SCHEMA)


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, most_covered: float = 0.5) -> DataFrame:
    """``documents`` without the passages that item windows cover.

    Documents of which the windows cover more than ``most_covered`` of the
    words are left out; all columns stay, other columns than ``text`` unchanged.
    """
    groups = _broadcast_items(benchmark, window)

    def remove(batches):
        for batch in text_slices(batches):
            rows = match_texts(groups, batch.column("text"))
            texts = [_without(text, r["hit_spans"]) if r["n_hit"] else text
                     for text, r in zip(batch.column("text").to_pylist(), rows)]
            at = batch.schema.get_field_index("text")
            batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield batch.filter(pa.array([r["n_hit"] <= most_covered * r["n_words"] for r in rows]))

    return documents.mapInArrow(remove, documents.schema)


def _without(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        parts.append(text[at : span["start"]])
        at = span["end"]
    return "".join(parts) + text[at:]


HIT_TYPES = {"n_words": pa.int64(), "n_hit": pa.int64(), "n_items": pa.int64(), "items_sha256": pa.string(),
             "contaminated": pa.bool_(),
             "hit_spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))}
