"""Conversion of legacy ARC web archives to WARC, and reading of WARC archives.

An ARC file starts with a version block, whose version number says which fields the header lines of its records have. A header line ends
with the record's length in bytes, so records are taken by length, never by searching for a separator. Each becomes a WARC
record with the equivalent identifier, timestamp, type and digests. Captures with the same payload
are stored once; the others become revisit records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import run_folder
from kestrel.sources.warehouse import stage

# Fields of a record's header line by ARC version; the length is always the last.
ARC_FIELDS = {
    1: ["url", "ip", "date", "mime", "length"],
    2: ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"],
}
END = b"\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "archive string, at bigint, url string, ip string, date string, mime string, head binary, payload binary, truncated boolean"
FLUSH_BYTES = 8_000_000


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of an ARC file (gzipped or not) after its version block, with their byte positions.

    A file without a readable version block counts as version 1. A record that ends before its declared length is marked
    as truncated; reading stops at a line that is no header.
    """
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at, fields = 0, ARC_FIELDS[1]
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        stop = content.find(b"\n", at)
        line = content[at:stop if stop >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r")
        opening = line.startswith("filedesc:")
        if opening and stop >= 0:
            version = content[stop + 1:stop + 2]
            fields = ARC_FIELDS.get(int(version) if version.isdigit() else 1, ARC_FIELDS[1])
        values = line.rsplit(" ", len(fields) - 1)  # an address may hold spaces, the other fields can't
        if len(values) != len(fields) or not values[-1].isdigit() or stop < 0:
            return
        record = dict(zip(fields, values))
        begin, length = stop + 1, int(record["length"])
        if not opening:
            yield record | {"at": at, "block": content[begin:begin + length], "truncated": begin + length > len(content)}
        at = begin + length


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Header (with its blank line) and payload of an HTTP response; other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(i + len(mark)) for mark in (b"\r\n\r\n", b"\n\n") if (i := block.find(mark)) >= 0]
    return (block[:min(ends)], block[min(ends):]) if ends else (block, b"")


def read_arc(archives: DataFrame, name_column: str = "name", content_column: str = "content") -> DataFrame:
    """One row per record of ARC files given as rows of name and bytes. Null contents have no records."""
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary(), pa.binary(), pa.bool_()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split(" ")[0] for c in RECORD.split(", ")]
        for batch in batches:
            rows, held = [], 0
            for name, content in zip(batch.column(0), batch.column(1)):
                for r in arc_records(content.as_py() or b""):
                    rows.append((name.as_py(), r["at"], r["url"], r["ip"], r["date"], r["mime"], *split_http(r["block"]), r["truncated"]))
                    held += len(r["block"])
                    if held > FLUSH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return archives.select(F.col(name_column).cast("string"), F.col(content_column).cast("binary")).mapInArrow(parse, RECORD)


def record_id(archive: str, at: int) -> str:
    """The same identifier for the same ARC record in every run."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{at}')}>"


def _timestamp(date: str) -> str:
    """An ARC date (YYYYMMDDhhmmss, perhaps shorter) as a WARC date."""
    d = (date if date.isdigit() else "")[:14]
    d = d + "19700101000000"[len(d):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(r: dict) -> bytes:
    """A WARC record without the two line ends that close it. ``r`` is a row of an ARC record and the record it revisits, if any."""
    revisit = r["keeper"] is not None
    http = bool(r["head"])
    block = r["head"] if revisit else r["head"] + r["payload"]
    lines = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": record_id(r["archive"], r["at"]),
        "WARC-Date": _timestamp(r["date"]),
        "WARC-Target-URI": r["url"],
        "WARC-IP-Address": r["ip"],
        "WARC-Payload-Digest": f"sha1:{r['digest']}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "X-Payload-Length": str(r["bytes"]),
        "Content-Type": "application/http; msgtype=response" if http else r["mime"],
        "Content-Length": str(len(block)),
    }
    if revisit:
        lines |= {"WARC-Refers-To": record_id(r["keeper"]["archive"], r["keeper"]["at"]), "WARC-Profile": SAME_PAYLOAD}
    if r["truncated"]:
        lines["WARC-Truncated"] = "unspecified"
    return END.join([b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in lines.items()), b"", block])


def convert(archives: DataFrame, folder: str, min_revisit_bytes: int = 0, number_header: str = "X-Capture-Number",
            name_column: str = "name", content_column: str = "content") -> None:
    """Write the records of ARC files as gzipped WARC archives into a new folder.

    Of captures with equal payloads of ``min_revisit_bytes`` or more, the one with the largest number in the HTTP header
    ``number_header`` is stored in full (without numbers: the last by archive name and position); the others become revisits. Only
    digests are shuffled to find them. File names should be unique, as identifiers derive from name and position.
    """
    work = run_folder(archives.sparkSession, "archives")
    records = read_arc(archives, name_column, content_column)
    number = F.regexp_extract(F.decode("head", "ISO-8859-1"), rf"(?im)^{number_header}:\s*(-?\d+)", 1)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [p.as_py() for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(3), pa.array([digest(p) for p in payloads], pa.string()),
                 pa.array([len(p) for p in payloads], pa.int64())], ["archive", "at", "number", "digest", "bytes"])

    seen = stage(records.select("archive", "at", "payload", number.try_cast("bigint").alias("number"))
                 .mapInArrow(digested, "archive string, at bigint, number bigint, digest string, bytes bigint"), f"{work}/digests")
    keepers = (seen.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest", "bytes")
               .agg(F.max(F.struct("number", "archive", "at")).alias("keeper")))
    itself = (F.col("keeper.archive") == F.col("archive")) & (F.col("keeper.at") == F.col("at"))
    roles = seen.join(keepers, ["digest", "bytes"], "left").select(
        "archive", "at", "digest", "bytes", F.when(~itself, F.col("keeper")).alias("keeper"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_arrays([pa.array([warc_record(r) for r in batch.slice(at, 500).to_pylist()], pa.binary())], ["record"])

    full = records.join(roles, ["archive", "at"]).withColumn(
        "payload", F.when(F.col("keeper").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    # The text writer closes every record with the two line ends that the format asks for.
    (full.mapInArrow(written, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", 5000).text(folder))


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC archive."""
    if content[:2] == b"\x1f\x8b":
        content = gzip.decompress(content)
    at = 0
    while (stop := content.find(b"\r\n\r\n", at)) >= 0:
        version, *lines = content[at:stop].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        begin, length = stop + 4, int(headers["content-length"])
        yield headers, content[begin:begin + length]
        at = begin + length + 4


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC archives in a folder: ``record_id, type, url, date, refers_to, head, payload,
    payload_digest`` and ``payload_bytes``. A revisit has no payload, but the digest and length of the full one; stored payloads
    are digested anew."""
    schema = ("record_id string, type string, url string, date string, refers_to string, head binary, payload binary, "
              "payload_digest string, payload_bytes bigint")
    names = [c.split(" ")[0] for c in schema.split(", ")]
    kinds = [*[pa.string()] * 5, pa.binary(), pa.binary(), pa.string(), pa.int64()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for h, block in warc_records(content.as_py()):
                    head, payload = split_http(block)
                    revisit = h["warc-type"] == "revisit"
                    rows.append((h["warc-record-id"], h["warc-type"], h.get("warc-target-uri"), h.get("warc-date"), h.get("warc-refers-to"),
                                 head, None if revisit else payload,
                                 h["warc-payload-digest"].removeprefix("sha1:") if revisit else digest(payload),
                                 int(h["x-payload-length"]) if revisit else len(payload)))
                    held += len(block)
                    if held > FLUSH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, schema)


def captures(records: DataFrame, number_header: str = "X-Capture-Number") -> DataFrame:
    """Numbered captures among WARC records, with the number of the capture that a revisit refers to."""
    number = F.regexp_extract(F.decode("head", "ISO-8859-1"), rf"(?im)^{number_header}:\s*(-?\d+)", 1).try_cast("bigint")
    known = records.where("type in ('response', 'revisit')").select(
        number.alias("number"), "record_id", "type", "refers_to", "payload_digest", "payload_bytes")
    named = known.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("number").alias("refers_to_number"))
    return known.join(named, "refers_to", "left").select("number", "type", "payload_digest", "payload_bytes", "refers_to_number")
