"""Web archives: writing them, splitting one gzip stream into members, reading them back.

``write_archives`` stores one record per page in files that are each a single
gzip stream, which can only be read from the start.  ``normalise_archives``
inflates such a stream once, writes every record as a gzip member of its own
and puts an index of the members' offsets beside the file.  ``read_archives``
goes by that index, so any record can be read alone.

Pages with equal payloads are stored once: the page with the largest id is the
response, the others revisit it.  Payloads under ``least_revisit`` bytes are
always responses.  A null page text is an empty payload.  Repeated rows have a
record each, also if they agree in all columns.

Files are reached through Arrow's file systems, so the folder may be any
storage that all executors share.  Every attempt of a task writes files of its
own, and only those of the attempt that succeeded are listed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailcover.functions.frames import materialize

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"
# Stands for the id of a page that has none.
NO_ID = "none"
READ_BYTES = 1 << 20
# A new file is begun beyond so many bytes of records, so that one task can normalise any file.
FILE_BYTES = 256 << 20
LEVEL = 3
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "url string, payload binary")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path that a folder's address stands for."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def payload_digest() -> Column:
    """SHA-1 of a page's payload."""
    return F.unhex(F.sha1(F.coalesce("html", F.lit(""))))


def find_revisits(pages: DataFrame, least_revisit: int = 0) -> DataFrame:
    """(page_id, digest, refers_to), once each, for payloads that a page with a larger id holds too.

    Of several rows with the largest id all are responses, as are rows without an id.
    """
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= least_revisit
    digests = pages.where(long_enough).select(F.col("page_id").cast("long"), payload_digest().alias("digest"))
    repeated = materialize(digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                           .where("n > 1").drop("n"))
    return digests.join(repeated, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit has no block but states its payload's digest and length."""
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{RECORD_ID}{NO_ID if page_id is None else page_id}>"), ("WARC-Date", date),
            ("WARC-Target-URI", re.sub(r"[\x00-\x20]+", " ", url or "").strip()),
            ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
            ("Payload-Length", str(len(payload)))]
    block = HTTP_HEAD + payload
    if refers_to is not None:
        block = b""
        head += [("WARC-Refers-To", f"<{RECORD_ID}{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) to archives under ``folder``; returns their paths."""
    revisits = find_revisits(pages, least_revisit)
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", payload_digest().alias("digest"))
    rows = rows.join(revisits, ["page_id", "digest"], "left")

    def write(batches):
        store, top = open_folder(folder)
        store.create_dir(top)
        file = packer = None
        paths, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if file is None:
                    paths.append(f"{top}/{uuid.uuid4().hex}.warc.gz")
                    file, packer, size = store.open_output_stream(paths[-1], compression=None), zlib.compressobj(LEVEL, wbits=31), 0
                record = format_record(page_id, url, (html or "").encode(), refers_to, date)
                file.write(packer.compress(record))
                size += len(record)
                if size >= FILE_BYTES:
                    file.write(packer.flush())
                    file.close()
                    file = None
        if file is not None:
            file.write(packer.flush())
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    return rows.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string")


class RecordStream:
    """Records of an archive that is read forward only, in pieces of bounded size."""

    def __init__(self, file):
        self.file, self.unpacker, self.packed, self.buffer = file, zlib.decompressobj(31), b"", b""

    def _fill(self) -> bool:
        """Inflate some more; false at the end of the file."""
        if self.unpacker.eof:
            self.packed = self.unpacker.unused_data or self.file.read(READ_BYTES)
            self.unpacker = zlib.decompressobj(31)
        elif not self.packed:
            self.packed = self.file.read(READ_BYTES)
        if not self.packed:
            return False
        self.buffer += self.unpacker.decompress(self.packed, READ_BYTES)
        self.packed = self.unpacker.unconsumed_tail
        return True

    def records(self) -> Iterator[tuple[bytes, Iterator[bytes]]]:
        """Each record's head and, in pieces, the rest; the pieces must be read before the next record."""
        while True:
            while (end := self.buffer.find(b"\r\n\r\n")) < 0:
                if not self._fill():
                    if self.buffer.strip():
                        raise ValueError("the archive ends inside a record")
                    return
            head, self.buffer = self.buffer[: end + 4], self.buffer[end + 4 :]
            yield head, self._pieces(int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1]) + 4)

    def _pieces(self, left: int) -> Iterator[bytes]:
        while left:
            if not self.buffer and not self._fill():
                raise ValueError("the archive ends inside a record")
            piece, self.buffer = self.buffer[:left], self.buffer[left:]
            left -= len(piece)
            yield piece


def normalise_archive(store: fs.FileSystem, source: str, target: str) -> int:
    """Rewrite one archive with a gzip member per record, and its index; returns the number of records."""
    index, offset = [], 0
    with store.open_input_stream(source, compression=None) as file, store.open_output_stream(target, compression=None) as out:
        for head, pieces in RecordStream(file).records():
            packer = zlib.compressobj(LEVEL, wbits=31)
            size = out.write(packer.compress(head))
            for piece in pieces:
                size += out.write(packer.compress(piece))
            size += out.write(packer.flush())
            record = re.search(rb"(?i)\r\nwarc-record-id: *(\S+)", head)[1].decode()
            index.append(f"{offset}\t{size}\t{record}\n")
            offset += size
    with store.open_output_stream(f"{target}.index", compression=None) as out:
        out.write("".join(index).encode())
    return len(index)


def normalise_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives listed in ``paths`` into ``folder``; returns path and number of records."""

    def normalise(batches):
        store, top = open_folder(folder)
        store.create_dir(top)
        for batch in batches:
            for source in batch.column("path").to_pylist():
                target = f"{top}/{uuid.uuid4().hex}.warc.gz"
                n = normalise_archive(store, source, target)
                yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([n], pa.int64())], ["path", "n_records"])

    return paths.select("path").mapInArrow(normalise, "path string, n_records long")


def parse_record(record: bytes) -> dict:
    """The fields of one record; digest and length of a response are taken from its payload."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    name = lambda key: fields.get(key, NO_ID).strip("<>").removeprefix(RECORD_ID)
    number = lambda key: None if name(key) == NO_ID else int(name(key))
    row = {"page_id": number("warc-record-id"), "refers_to": number("warc-refers-to"), "record_type": fields["warc-type"],
           "url": fields["warc-target-uri"], "payload": None, "payload_bytes": int(fields["payload-length"]),
           "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")}
    if row["record_type"] == "response":
        row["payload"] = payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
        row["payload_bytes"] = len(payload)
        row["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return row


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, found by their indexes; a revisit has no payload."""
    types = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
             "refers_to": pa.int64(), "url": pa.string(), "payload": pa.binary()}

    def read(batches):
        store, _ = open_folder(folder)
        to_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in types.items()], list(types))
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(f"{path}.index", compression=None) as file:
                    index = [tuple(map(int, x.split("\t")[:2])) for x in file.read().decode().splitlines()]
                rows, size = [], 0
                with store.open_input_file(path) as file:
                    for offset, length in index:
                        record = zlib.decompress(file.read_at(length, offset), 31)
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > READ_BYTES * 8:
                            yield to_batch(rows)
                            rows, size = [], 0
                if rows:
                    yield to_batch(rows)

    return paths.select("path").mapInArrow(read, RECORD_SCHEMA)


def store_and_read(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write pages to archives in ``folder``, normalise these, and read all records back."""
    written = one_task_each(materialize(write_archives(pages, f"{folder}/whole", least_revisit)))
    members = one_task_each(materialize(normalise_archives(written, f"{folder}/members")))
    return read_archives(members, folder)


def one_task_each(paths: DataFrame) -> DataFrame:
    """Listed files dealt over as many partitions as there are files."""
    return paths.repartition(max(paths.count(), 1), "path")
