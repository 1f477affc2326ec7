"""WARC archives with a Zstandard dictionary, written and read by Spark tasks.

Pages of one site share most of their markup, but each record must stay readable on its own. So
every archive begins with a skippable frame that holds a dictionary built from its first records,
and every record is a frame of its own, compressed with that dictionary (``.warc.zst``). A reader
needs nothing but the archive, and can start at any record.

Pages with equal payloads are stored once: all but one become ``revisit`` records, which keep the
HTTP header and name the record that holds the payload.

Tasks write below a folder that every executor can reach. An archive counts only when its task has
returned its name, so a task that is lost or runs twice leaves a file that nobody reads, and no
page is lost or doubled.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import checkpointed
from starloom.llm.words import PIECE_BYTES, pieces
from starloom.operators.joins import lookup

#: Payloads below this size are stored again instead of being referred to.
REVISIT_BYTES = 100
#: Largest dictionary.
DICTIONARY_BYTES = 110 << 10
_SKIPPABLE = 0x184D2A5D  # the frame that holds a dictionary
_LEVEL = 3
_END = b"\r\n"
_CONTROL = re.compile(r"[\x00-\x20\x7f]")


def record_id(key: int | None) -> str:
    """The URN of a page's record: a UUID (version 8) that holds the page's number."""
    number = (1 << 80) if key is None else (key & (1 << 64) - 1) >> 62 << 64 | key & (1 << 62) - 1
    return uuid.UUID(int=number | 8 << 76 | 2 << 62).urn


def key_of(urn: str) -> int | None:
    """The page's number in the URN of its record."""
    number = uuid.UUID(urn).int
    if number >> 80:
        return None
    key = (number >> 64 & 3) << 62 | number & (1 << 62) - 1
    return key - (1 << 64) if key >> 63 else key


def _headers(*fields: tuple[str, object]) -> bytes:
    return b"".join(f"{name}: {value}\r\n".encode() for name, value in fields if value is not None) + _END


def _record(kind: str, block: bytes, *fields: tuple[str, object]) -> bytes:
    return b"WARC/1.1\r\n" + _headers(("WARC-Type", kind), *fields, ("Content-Length", len(block))) + block + _END * 2


def page_record(key: int | None, url: str | None, page: bytes, refers_to: int | None, date: str) -> bytes:
    """A page's record: a response with the page, or a revisit that refers to another page's record."""
    revisit = refers_to is not None
    http = b"HTTP/1.1 200 OK\r\n" + _headers(("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(page)))
    return _record(
        "revisit" if revisit else "response",
        http if revisit else http + page,
        ("WARC-Record-ID", f"<{record_id(key)}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", _CONTROL.sub(lambda m: f"%{ord(m[0]):02X}", url or "about:blank")),
        ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(page).hexdigest()),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("WARC-Refers-To", f"<{record_id(refers_to)}>" if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
    )


def dictionary_of(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for such records; empty where they are too few or too much alike for one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 20)
    try:
        return zstandard.train_dictionary(size, records, k=200, d=8).as_bytes() if len(records) > 7 and size >= 512 else b""
    except zstandard.ZstdError:  # the trainer finds nothing to share
        return b""


class _Archive:
    """An archive that is being written: holds back the first records until there is a dictionary."""

    def __init__(self, files: fs.FileSystem, path: str, sample_bytes: int):
        self.path, self.out, self.records, self.held = path, files.open_output_stream(path, compression=None), 0, []
        self.held_bytes, self.sample_bytes, self.compressor = 0, sample_bytes, None

    def add(self, record: bytes) -> None:
        self.records += 1
        if self.compressor:
            self.out.write(self.compressor.compress(record))
            return
        self.held.append(record)
        self.held_bytes += len(record)
        if self.held_bytes >= self.sample_bytes:
            self._start()

    def _start(self) -> None:
        dictionary = dictionary_of(self.held)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(dictionary)) + dictionary)
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if known:
            known.precompute_compress(level=_LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=known, write_checksum=True)
        for record in self.held:
            self.out.write(self.compressor.compress(record))
        self.held = []

    def close(self) -> tuple[str, int, int]:
        if not self.compressor:
            self._start()
        size = self.out.tell()
        self.out.close()
        return self.path, self.records, size


def with_references(pages: DataFrame, key: str = "page_id", page: str = "html") -> DataFrame:
    """All rows and columns of ``pages``, with ``__refers_to``: the lowest key that holds an equal page.

    It is null for the row with that key itself, and for pages of less than ``REVISIT_BYTES``.
    """
    body = F.coalesce(F.col(page), F.lit(""))
    digest = F.when(F.octet_length(body) >= REVISIT_BYTES, F.unhex(F.sha2(body, 256)))
    first = pages.groupBy(digest.alias("__same")).agg(F.min(key).alias("__first"), F.count(F.lit(1)).alias("__n"))
    repeated = checkpointed(first.where("__n > 1 and __same is not null").select("__same", "__first"))
    found = lookup(pages.withColumn("__digest", digest), repeated, "__digest", "__same")
    return found.select(*pages.columns, F.when(~F.col(key).eqNullSafe(F.col("__first")), F.col("__first")).alias("__refers_to"))


def write(
    pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", page: str = "html", date: _dt.datetime | None = None,
    archive_bytes: int = 1 << 30, sample_bytes: int = 4 << 20,
) -> DataFrame:
    """Write a record for each row of ``pages``; returns ``path``, ``records`` and ``bytes`` of each archive.

    An archive is closed once it has ``archive_bytes``. Its dictionary is built from its first records,
    up to ``sample_bytes`` of them.

    A null page is an empty one, a null address ``about:blank``, and other columns are ignored. Rows
    with equal keys each get a record; those that hold the first of equal pages stay responses. A row
    with a null key can refer to another one, but none refers to it. An empty table gives no archive.
    """
    rows = with_references(pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(page).alias("page")), "key", "page")
    day = (date or _dt.datetime.now(_dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, archive = [], None
        for batch in pieces(batches, "page"):
            for number, address, body, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    files, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)
                    files.create_dir(root)
                    archive = _Archive(files, f"{root.rstrip('/')}/{uuid.uuid4().hex}.warc.zst", sample_bytes)
                    archive.add(_record("warcinfo", b"format: WARC File Format 1.1\r\n", ("WARC-Record-ID", f"<{uuid.uuid4().urn}>"), ("WARC-Date", day), ("Content-Type", "application/warc-fields")))
                archive.add(page_record(number, address, (body or "").encode("utf-8", "surrogatepass"), refers_to, day))
                if archive.out.tell() >= archive_bytes:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        yield pa.RecordBatch.from_pylist([{"path": p.rsplit("/", 1)[1], "records": n, "bytes": b} for p, n, b in done], pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    return checkpointed(rows.mapInArrow(write_part, "path string, records long, bytes long"))


def records(stream: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a ``.warc.zst`` stream."""
    kind, size = struct.unpack("<II", stream.read(8))
    if kind != _SKIPPABLE:
        raise ValueError("the archive does not begin with a dictionary frame")
    dictionary = stream.read(size)
    known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    plain = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=known).stream_reader(stream, read_across_frames=True), 1 << 20)
    while version := plain.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {version[:20]!r}")
        fields = {}
        while line := plain.readline().rstrip(_END):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = plain.read(int(fields["content-length"]))
        if plain.read(4) != _END * 2:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def read(archives: DataFrame, folder: str) -> DataFrame:
    """The pages in the archives that ``write`` has listed.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (SHA-256), ``record_type``,
    ``refers_to`` and ``payload``, which is null for revisits. Payloads that don't have the size and
    digest of their record's header stop the job.
    """
    names = archives.select("path").repartition(max(1, archives.rdd.getNumPartitions()), "path")

    def read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                files, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)
                rows, held = [], 0
                with files.open_input_stream(f"{root.rstrip('/')}/{name}", compression=None) as stream:
                    for fields, block in records(stream):
                        if fields["warc-type"] not in ("response", "revisit"):
                            continue
                        http, _, payload = block.partition(_END * 2)
                        size = int(re.search(rb"(?im)^content-length: *(\d+)", http)[1])
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
                        refers_to = key_of(fields["warc-refers-to"].strip("<>")) if revisit else None
                        rows.append((key_of(fields["warc-record-id"].strip("<>")), fields["warc-target-uri"], size, digest, fields["warc-type"], refers_to, None if revisit else payload))
                        held += len(block) + 256
                        if held > PIECE_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return names.mapInArrow(
        read_part, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    )
