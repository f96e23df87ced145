"""Write pages as Zstandard WARC archives and read such archives back.

An archive is a run of Zstandard frames, one for each record, after a skippable frame
with the dictionary they were compressed with. A page whose payload equals another's
becomes a revisit record that names the other and holds only the response's headers.

Archives are written through Spark's text writer, whose line separator is here an empty
skippable frame: any file system that Spark writes to will do, and every Zstandard reader
passes over the separators.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.workspace import Workspace

DICTIONARY_BYTES = 16 << 10
#: The first records of an archive, from which its dictionary is made.
DICTIONARY_RECORDS = 300
#: An archive of this size is closed, and another begun.
ARCHIVE_BYTES = 64 << 20

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
#: The first bytes of a frame with data or of a skippable one.
FRAME_START = re.compile(rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, problem string"


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(name: str, uri: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{name}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if uri is not None:
        headers.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "".join(f"%{b:02X}" for b in c.encode()) for c in uri))
    if refers_to:
        headers += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _archives(batches: Iterator[pa.RecordBatch], date: str, most: int) -> Iterator[pa.RecordBatch]:
    """Whole archives, each begun by the dictionary's frame and ended once it holds ``most`` bytes."""
    compressor, head, frames, size = None, [], [], 0
    whole = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(head + frames)], pa.binary())], ["archive"])
    for batch in batches:
        records = [_record(*(x.as_py() for x in row), date) for row in zip(*batch.columns)]
        if compressor is None and records:
            dictionary = _dictionary(records[:DICTIONARY_RECORDS])
            compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
            if dictionary:
                data = dictionary.as_bytes()
                head = [struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data]
        for record in records:
            frames.append(compressor.compress(record))
            size += len(frames[-1])
            if size >= most:
                yield whole()
                frames, size = [], 0
    if frames:
        yield whole()


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of these records; none if they are too few or too short for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", least: int = 0, date: str | None = None, archive_bytes: int = ARCHIVE_BYTES
) -> None:
    """Write a record for every page into archives under ``path``.

    Of pages whose payloads are equal and of ``least`` bytes or more, the one with the largest
    id is the response and the others revisit it; a null payload is empty. Record ids are
    ``urn:page:`` and the page's id, so repeated rows share one. Other columns are left out.
    ``date`` is the capture time in the headers, by default the time of the call. A partition's
    archive ends with the record that brings it to ``archive_bytes``, and another begins: archives
    are written and read back whole.
    """
    work = Workspace(pages.sparkSession, "warc")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    chosen = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("uri"), payload.alias("payload"))
    chosen = chosen.withColumn("digest", F.when(F.octet_length("payload") >= least, F.unhex(F.sha2("payload", 256))))
    repeated = chosen.where("digest is not null").groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("last"))
    repeated = work.write_plain(repeated.where("first <> last").select("digest", "first"), "repeated")
    name = lambda column: F.concat(F.lit("urn:page:"), F.col(column).cast("string"))
    revisited = F.when(F.col("id") != F.col("first"), name("first"))
    records = chosen.join(repeated, "digest", "left").select(F.coalesce(name("id"), F.lit("urn:page:")).alias("name"), "uri", revisited.alias("refers_to"), "payload")
    archives = records.mapInArrow(lambda batches: _archives(batches, date, archive_bytes), "archive binary")
    one_a_file = archives.select(F.col("archive").cast("string")).write.option("maxRecordsPerFile", 1)
    one_a_file.option("lineSep", SEPARATOR.decode()).text(path)


def _read_frame(archive: memoryview, at: int, decompressor: zstandard.ZstdDecompressor) -> tuple[bytes | None, int]:
    """The record in the frame that starts there, None in a skippable one, and where the frame ends."""
    magic, size = struct.unpack("<II", bytes(archive[at : at + 8]).ljust(8, b"\0"))
    if magic in SKIPPABLE_MAGICS:
        end = at + 8 + size
        if end > len(archive) or end < len(archive) and not FRAME_START.match(archive, end):
            raise zstandard.ZstdError("no frame follows a skippable one")
        return None, end
    frame, parts = decompressor.decompressobj(), []
    while not frame.eof:
        if at >= len(archive):
            raise zstandard.ZstdError("the last frame is cut off")
        piece = archive[at : at + 8192]
        parts.append(frame.decompress(piece))
        at += len(piece)
    return b"".join(parts), at - len(frame.unused_data)


def _split_frames(archive: memoryview, damaged: Callable[[zstandard.ZstdError], None] | None = None) -> Iterator[bytes]:
    """The records' bytes.

    What can't be decoded is passed over up to the next frame that can; ``damaged`` gets one error
    for each such stretch. Without it, the error is raised.
    """
    decompressor, at, lost = zstandard.ZstdDecompressor(), 0, False
    while at < len(archive):
        try:
            magic, size = struct.unpack("<II", bytes(archive[at : at + 8]).ljust(8, b"\0"))
            if magic == DICTIONARY_MAGIC and at == 0 and 8 + size <= len(archive):
                data = bytes(archive[8 : 8 + size])
                if data.startswith(FRAME_MAGIC):  # the dictionary may be compressed itself
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
                at = 8 + size
                continue
            record, at = _read_frame(archive, at, decompressor)
        except zstandard.ZstdError as error:
            if damaged is None:
                raise
            if not lost:
                damaged(error)
            lost = True
            start = FRAME_START.search(archive, at + 1)
            at = start.start() if start else len(archive)
            continue
        lost = False
        if record is not None:
            yield record


def parse_record(record: bytes) -> dict:
    """A record's fields, and in ``problem`` what is wrong with its headers, lengths or digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {key.strip().lower(): value.strip() for key, _, value in (line.partition(":") for line in lines)}
    row = {
        "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "record_type": headers.get("warc-type"),
        "uri": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None,
        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    length = headers.get("content-length", "")
    if not version.startswith("WARC/1."):
        return row | {"problem": "no WARC version"}
    if None in (row["record_id"], row["record_type"]) or "warc-date" not in headers:
        return row | {"problem": "a mandatory header is missing"}
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return row | {"problem": "the block's length isn't the one given"}
    if not headers.get("content-type", "").startswith("application/http"):
        return row | {"payload": rest[:-4], "payload_bytes": int(length)}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    given = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    row["payload_bytes"] = int(given[0]) if given and given[0].isdigit() else len(payload)
    if row["record_type"] == "revisit":
        return row
    if len(payload) != row["payload_bytes"]:
        return row | {"problem": "the payload's length isn't the one given"}
    if row["payload_digest"] not in (None, payload_digest(payload)):
        return row | {"problem": "the payload's digest isn't the one given"}
    return row | {"payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for a revisit,
    which has no payload of its own. ``problem`` says what is wrong with a record; frames
    that can't be decoded give one such row for each stretch of them, and reading goes on after it.
    """
    fields = ["record_id", "record_type", "uri", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]
    schema = pa.schema(list(zip(fields, kinds)))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                damaged = lambda error: rows.append({"problem": f"a frame can't be decoded: {error}"})
                for record in _split_frames(memoryview(archive.as_buffer()), damaged):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)
