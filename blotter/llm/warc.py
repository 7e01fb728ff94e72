"""WARC archives: a writer, and a reader that splits large archives.

An archive is a row of gzip members, one per record.  The reader lets Spark
deal out byte ranges of the files.  Each task scans its range for the gzip
magic number, takes what follows as a candidate member, and validates it by
decoding its header and data; it owns the records that start in its range.
Compressed data may hold the magic number by chance, so a candidate that does
not decode belongs to the member before it, which may have begun in the range
before: such leftovers are few and are put together in a second step.

Both ways go through Spark's own file sources, so any file system works.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.scratch import Scratch

# Payloads of fewer bytes are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
COMPRESSION_LEVEL = 2

MAGIC = b"\x1f\x8b\x08"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "record_id long, record_type string, uri string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_FIELDS = pa.schema([
    ("record_id", pa.int64()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``size`` and ``refers_to`` to rows of (id, payload).

    Of equal payloads the row with the least id is the response and the
    others refer to it; short payloads refer to nothing.
    """
    sized = pages.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload").cast("long"))
    first = (
        sized.where(F.col("size") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.first("size").alias("size"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Joined on the size too: it follows from the digest, and the join then has
    # an exchange of its own, whose crowded partitions Spark can split.
    return sized.join(first, ["digest", "size"], "left").withColumn(
        "refers_to", F.when(F.col("id") != F.col("first"), F.col("first"))
    ).drop("first")


def _member(record_id, uri, digest, size, refers_to, payload: bytes) -> bytes:
    revisit = refers_to is not None
    body = b"" if revisit else HTTP_HEAD + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:record:{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', uri or '')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"X-Payload-Length: {size}",
        *([f"WARC-Refers-To: <urn:record:{refers_to}>",
           "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    pack = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
    out = pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()
    if out[-1]:  # 16 MB or more: an empty member follows, which ends in a zero
        out += zlib.compress(b"", wbits=31)
    return out


def write_archives(records: DataFrame, path: str) -> None:
    """Write (id, uri, digest, size, refers_to, payload) rows as archives in a new folder.

    A gzip member ends with the size of its data, whose last byte is zero; so
    members without that byte, separated by zero bytes, are a valid archive,
    and Spark's text writer can write it with its usual safety.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns[:5]), batch.column(5))
            members = [_member(*fields, payload.as_py())[:-1] for *fields, payload in rows]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    columns = records.select("id", "uri", "digest", "size", "refers_to", "payload")
    columns.mapInArrow(pack, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _record(data: bytes) -> tuple | None:
    """Fields of one decoded WARC record; None for other data."""
    head, _, body = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        return None
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    number = lambda name: int(m[0]) if (m := re.search(r"-?\d+(?=>?$)", fields.get(name, ""))) else None
    body = body[: number("content-length")]
    payload = body.partition(b"\r\n\r\n")[2] if body.startswith(b"HTTP/") else body
    kind = fields.get("warc-type")
    if kind == "revisit":
        size, digest = number("x-payload-length"), fields.get("warc-payload-digest", "").rpartition(":")[2]
        payload = None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return number("warc-record-id"), kind, fields.get("warc-target-uri"), number("warc-refers-to"), size, digest, payload


class _Members:
    """Puts pieces between magic numbers together to gzip members."""

    def __init__(self) -> None:
        self.open, self.unpack, self.data = b"", None, []

    def add(self, piece: bytes) -> tuple[list[bytes], bytes | None]:
        """Data of a member that is complete now, and a piece that fits nowhere here."""
        for unpack, data in ((self.unpack, self.data), (zlib.decompressobj(31), [])):
            if unpack is None:
                continue
            try:
                part = unpack.decompress(MAGIC + piece)
            except zlib.error:
                continue
            if unpack.eof:
                self.open, self.unpack, self.data = b"", None, []
                return [b"".join([*data, part])], None
            self.open = (self.open if unpack is self.unpack else b"") + MAGIC + piece
            self.unpack, self.data = unpack, [*data, part]
            return [], None
        return [], MAGIC + piece


def _rows(records: list[tuple]) -> list[pa.Array]:
    return [pa.array([r[i] for r in records], f.type) for i, f in enumerate(_FIELDS)]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``.

    The payload of a revisit is null, its size and digest are those that the
    record states.  Data that is no WARC record gives no row.
    """
    pieces = (
        spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(path)
        .select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    )
    schema = RECORD + ", file string, place long, leftover binary"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, members, place = None, _Members(), 0

        def batch_of(records, leftovers):
            n, m = len(records), len(leftovers)
            columns = [pa.concat_arrays([a, pa.nulls(m, a.type)]) for a in _rows(records)]
            extra = [pa.array([None] * n + [x[i] for x in leftovers], t) for i, t in enumerate((pa.string(), pa.int64(), pa.binary()))]
            return pa.RecordBatch.from_arrays(columns + extra, [*_FIELDS.names, "file", "place", "leftover"])

        for batch in batches:
            records, leftovers = [], []
            for piece, file, start in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if (file, start) != here:
                    if members.open:
                        leftovers.append((here[0], here[1] + place, members.open))
                    here, members, place = (file, start), _Members(), 0
                    if start == 0:
                        continue  # what comes before the first magic number
                piece = piece.as_py()
                done, lost = members.add(piece)
                records += [r for d in done if (r := _record(d))]
                if lost:
                    leftovers.append((file, start + place, lost))
                place += 1
            yield batch_of(records, leftovers)
        if members.open:
            yield batch_of([], [(here[0], here[1] + place, members.open)])

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        members, records = _Members(), []
        for piece in rows.sort_values("place")["leftover"]:
            done, _ = members.add(bytes(piece)[len(MAGIC) :])
            records += [r for d in done if (r := _record(d))]
        return pd.DataFrame(records, columns=_FIELDS.names).astype(object)

    scanned = Scratch(spark).write(pieces.mapInArrow(scan, schema), "records")
    names = _FIELDS.names
    joined = scanned.where("leftover IS NOT NULL").groupBy("file").applyInPandas(join, RECORD)
    return scanned.where("leftover IS NULL").select(*names).union(joined)
