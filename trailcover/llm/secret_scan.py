"""Finding credentials in texts: keyword automaton, anchored patterns, embedded checksums.

An Aho-Corasick automaton finds the keywords with which credentials begin, in
one pass over the text.  Only there is a pattern tried, anchored at the
keyword.  Kinds that carry a checksum are kept only if it is right.  Runs of
hexadecimal digits have no keyword; the texts that hold a long enough run are
found on the batch's bytes.

Spans count code points, end exclusive.  Matches of one kind do not overlap;
those of different kinds may.  A null text counts as an empty one.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcover.llm.samples import schema_with
from trailcover.llm.words import text_bytes, text_slices

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_DIGITS = 16
SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int>>"


def checksum_holds(token: str) -> bool:
    """Whether a token's last six characters are the base-62 CRC-32 of its random part."""
    body, want = token[-36:-6], zlib.crc32(token[-36:-6].encode())
    digits = ""
    for _ in range(6):
        want, digit = divmod(want, 62)
        digits = BASE62[digit] + digits
    return bool(body) and token[-6:] == digits


class Kind(NamedTuple):
    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: object


# In the order in which spans with one start are listed; hex runs come after access keys.
KINDS = [
    Kind("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 12),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    Kind("hex", (), re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= HEX_DIGITS),
    Kind("repository", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"),
         lambda m: checksum_holds(m[0])),
    Kind("package", ("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), lambda m: checksum_holds(m[0])),
]
BASE_KINDS = ("assign", "access", "hex")
LONG_HEX = re.compile(rf"[0-9a-f]{{{HEX_DIGITS},}}")


def keyword_automaton():
    """Aho-Corasick automaton over all keywords, each with its length and kinds."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            automaton.add_word(word, (len(word), k))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, automaton, with_hex: bool = True) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the credentials in ``text``, in order."""
    # One character per code point, so that positions stay those of the text.
    plain = text if text.isascii() else text.encode("ascii", "replace").decode()
    hits: dict[int, list[int]] = {}
    for last, (length, kind) in automaton.iter(plain.lower()):
        hits.setdefault(kind, []).append(last - length + 1)
    found = []
    for kind, starts in hits.items():
        done = 0
        for start in sorted(starts):
            if start >= done and (match := KINDS[kind].pattern.match(text, start)):
                done = match.end()
                if KINDS[kind].accept(match):
                    found.append((start, kind, done))
    if with_hex:
        found += [(m.start(), 2, m.end()) for m in LONG_HEX.finditer(text)]
    return sorted(found)


def mask_spans(text: str, found: list[tuple[int, int, int]], mask: str = "[secret]") -> str:
    """``text`` with every credential replaced by ``mask``; spans that overlap are masked once."""
    parts, done = [], 0
    for start, _, end in found:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]


def _with_long_hex(texts: pa.Array) -> np.ndarray:
    """Which texts hold a run of hexadecimal digits that is long enough."""
    data, offsets = text_bytes(texts)
    digit = ((data >= 0x30) & (data <= 0x39)) | ((data >= 0x61) & (data <= 0x66))
    edges = np.flatnonzero(np.diff(np.concatenate(([0], digit.view(np.int8), [0]))))
    long = edges[::2][edges[1::2] - edges[::2] >= HEX_DIGITS]
    # A run may go on over the end of a text; the pattern then decides.
    rows = np.zeros(len(texts), bool)
    starts = np.searchsorted(offsets, long, "right") - 1
    ends = np.searchsorted(offsets, edges[1::2][edges[1::2] - edges[::2] >= HEX_DIGITS] - 1, "right") - 1
    for a, b in zip(starts, ends):
        rows[a : b + 1] = True
    return rows


def scan_secrets(documents: DataFrame, column: str = "text", out: str = "secrets", mask: bool = False) -> DataFrame:
    """``documents`` with the spans of the credentials in ``column``, by start, in the column ``out``.

    With ``mask``, the credentials in ``column`` itself are replaced as well; the
    spans are those of the text before that.
    """
    kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches):
        automaton = keyword_automaton()
        for batch in text_slices(batches, column):
            texts = batch.column(column).to_pylist()
            found = [find_secrets(text or "", automaton, has_hex)
                     for text, has_hex in zip(texts, _with_long_hex(batch.column(column)))]
            spans = [[{"kind": KINDS[k].name, "start": a, "end": b} for a, k, b in one] for one in found]
            if mask:
                texts = [mask_spans(text, one) if one else text for text, one in zip(texts, found)]
                at = batch.schema.get_field_index(column)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, pa.list_(kind_type))],
                                             [*batch.schema.names, out])

    documents = documents.drop(out)
    return documents.mapInArrow(scan, schema_with(documents, f"`{out}` {SPAN_SCHEMA}"))


def span_list(spans, kinds: tuple[str, ...] | None = None):
    """Spans as ``kind:start:end``, comma-joined; only those of ``kinds`` if given."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
