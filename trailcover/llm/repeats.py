"""Removing text that repeats across documents: passages and lines.

A *passage* is any ``RUN_WORDS`` consecutive words of a text, wherever they
begin; a longer repeated stretch consists of such passages and is thus found from
its first word to its last.  Lines of fewer words count as well.  Both are known
by the digest of their words, lower-cased and without regard to the spaces between
them.  Of equal ones, those in the document with the smallest id stay, and there
the first.

Listing every passage would take a row per word.  A passage therefore has a
*key*: the smallest hash among its runs of ``KEY_WORDS`` words.  Equal passages
have equal keys, and neighbouring passages mostly share theirs, so keys are few.
Only passages whose key occurs more than once are listed.

A run of repeated words is removed if it has at least ``RUN_WORDS`` words; of
shorter runs only whole lines of at least ``LINE_WORDS`` words are, as shorter
agreements are chance.  Removed spans are returned as code point offsets into the
original text, end exclusive.  Null texts stay null; texts without words stay as
they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize
from trailcover.llm.key_filter import broadcast_filter
from trailcover.llm.samples import free_name, schema_with
from trailcover.llm.words import BASE, NOT_SPACE, Words, mix, read_words, sequence_hash, text_slices

KEY_WORDS = 8
LINE_WORDS = 5
RUN_WORDS = 20


class Passages:
    """Passages and short lines of a batch in the order of their first words, with their sizes, digests and keys."""

    def __init__(self, words: Words):
        n = len(words.hash)
        self.words = words
        line = np.cumsum(np.append(0, words.data == 0x0A))[words.start]
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        self.new_line = np.ones(n + 1, bool)
        self.new_line[1:n] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        edges = np.flatnonzero(self.new_line)
        short = np.diff(edges) < RUN_WORDS
        lines, size = edges[:-1][short], np.diff(edges)[short]
        line_digest = size.astype(np.uint64)
        for j in range(size.max(initial=0)):
            of = np.flatnonzero(size > j)
            line_digest[of] = line_digest[of] * np.uint64(BASE) + words.hash[lines[of] + j]
        line_digest = mix(line_digest)
        runs = np.flatnonzero(text[: max(n - RUN_WORDS + 1, 0)] == text[RUN_WORDS - 1 :])
        run_key = smallest(sequence_hash(words.hash, KEY_WORDS), RUN_WORDS - KEY_WORDS + 1)[runs]
        begin = np.concatenate((runs, lines))
        order = np.argsort(begin, kind="stable")
        in_order = lambda of_runs, of_lines: np.concatenate((of_runs, of_lines))[order]
        self.begin = begin[order]
        self.end = self.begin + in_order(np.full(len(runs), RUN_WORDS), size)
        self.digest = in_order(sequence_hash(words.hash, RUN_WORDS)[runs], line_digest).view(np.int64)
        # Keys are mixed again, as smallest hashes are small.
        self.key = in_order(mix(run_key), line_digest).view(np.int64)
        self.text = text[self.begin]
        self.first = np.searchsorted(self.begin, words.first)

    def firsts(self, values: np.ndarray) -> np.ndarray:
        """For each passage the first one of its text with the same value."""
        mixed = mix(values.view(np.uint64) + mix(self.text.astype(np.uint64) + np.uint64(1)))
        _, first, which = np.unique(mixed, return_index=True, return_inverse=True)
        return first[which]

    def repeated_words(self, row: int, elsewhere: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Which words of a text are in passages with digests in ``elsewhere`` or that the text itself held before."""
        a, b = self.first[row], self.first[row + 1]
        at, n = self.words.first[row], self.words.first[row + 1] - self.words.first[row]
        begin, end = self.begin[a:b], self.end[a:b]
        # An earlier passage that overlaps its repetition stays whole.
        start = np.where(first[a:b] < np.arange(a, b), np.maximum(begin, self.end[first[a:b]]), end)
        start = np.where(np.isin(self.digest[a:b], elsewhere), begin, start)
        change = np.bincount(start - at, minlength=n + 1) - np.bincount(end - at, minlength=n + 1)
        return np.cumsum(change)[:n] > 0


def smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values; one result per start."""
    size = 1
    while size < n and len(values):
        step = min(size, n - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def passage_keys(documents: DataFrame) -> DataFrame:
    """(key, doc_id) of all passages and short lines, once per text."""

    def keys(batches):
        for batch in text_slices(batches):
            found = Passages(read_words(batch.column("text"), NOT_SPACE))
            new = np.flatnonzero(found.firsts(found.key) == np.arange(len(found.key)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.key[new]), batch.column("doc_id").take(pa.array(found.text[new]))], ["key", "doc_id"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "key long, doc_id long")


def passage_rows(documents: DataFrame, column: str, likely) -> DataFrame:
    """(digest, doc_id) of the passages and short lines whose ``column``, key or digest, may be in the filter ``likely``."""

    def rows(batches):
        for batch in text_slices(batches):
            found = Passages(read_words(batch.column("text"), NOT_SPACE))
            keep = np.flatnonzero(likely.value.may_hold(getattr(found, column)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.digest[keep]), batch.column("doc_id").take(pa.array(found.text[keep]))], ["digest", "doc_id"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "digest long, doc_id long")


def in_several(rows: DataFrame, column: str) -> DataFrame:
    """The values of ``column`` that several documents have, with the smallest of their ids as ``keeper``."""
    return materialize(rows.groupBy(column).agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
                       .where("keeper != last").drop("last"))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document the digests of the passages and short lines that a document with a smaller id holds too."""
    keys = in_several(passage_keys(documents), "key")
    keepers = in_several(passage_rows(documents, "key", broadcast_filter(keys, "key")), "digest")
    found = passage_rows(documents, "digest", broadcast_filter(keepers, "digest")).join(keepers, "digest").where("doc_id != keeper")
    return found.groupBy("doc_id").agg(F.collect_list("digest").alias("repeated"))


def removable_runs(repeated: np.ndarray, new_line: np.ndarray) -> list[tuple[int, int]]:
    """First and last word (exclusive) of the runs to remove; ``new_line`` tells for each word, and the end, if a line begins there."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], repeated.astype(np.int8), [0]))))
    runs = []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a >= RUN_WORDS:
            runs.append((a, b))
            continue
        # Otherwise only the whole lines in the run.
        starts = (a + np.flatnonzero(new_line[a : b + 1])).tolist()
        runs += [(s, e) for s, e in zip(starts[:-1], starts[1:]) if e - s >= LINE_WORDS]
    return runs


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` without repeated passages, with the spans taken from the original text in ``removed``."""
    documents = documents.drop("removed")
    marks = free_name(documents, "repeated")
    marked = documents.join(repeated_passages(documents).withColumnRenamed("repeated", marks), "doc_id", "left")
    marked = marked.select(*documents.columns, marks)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def clean(batches):
        for batch in text_slices(batches):
            passages = Passages(read_words(batch.column("text"), NOT_SPACE))
            words, first = passages.words, passages.firsts(passages.digest)
            texts, removed = batch.column("text").to_pylist(), []
            for row, digests in enumerate(batch.column(marks)):
                elsewhere = digests.values.to_numpy() if digests.is_valid else np.zeros(0, np.int64)
                a, b = words.first[row], words.first[row + 1]
                spans, parts, done, points = [], [], words.text_start[row], 0
                for s, e in removable_runs(passages.repeated_words(row, elsewhere, first), passages.new_line[a : b + 1]):
                    begin, end = words.start[a + s], words.end[a + e - 1]
                    start = points + _points(words.data[done:begin])
                    points = start + _points(words.data[begin:end])
                    spans.append({"start": start, "end": points})
                    done = end
                if spans:
                    text, at = texts[row], 0
                    for x in spans:
                        parts.append(text[at : x["start"]])
                        at = x["end"]
                    texts[row] = "".join(parts) + text[at:]
                removed.append(spans)
            columns = dict(zip(batch.schema.names, batch.columns)) | {
                "text": pa.array(texts, batch.schema.field("text").type), "removed": pa.array(removed, pa.list_(span))}
            del columns[marks]
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return marked.mapInArrow(clean, schema_with(documents, "removed array<struct<start:int,end:int>>"))


def _points(data: np.ndarray) -> int:
    """Code points in UTF-8 bytes."""
    return int(np.count_nonzero((data & 0xC0) != 0x80))
