"""Web archives (WARC 1.1, one gzip member per record) with an index of every record.

Each task writes one archive file and returns the index rows of its records:
file, offset, length, URL and digest. The index is stored as a table, and only
files that it names count, so a task that ran twice leaves no record twice.
Reading starts from index rows: they are sorted by file and offset, neighbouring
byte ranges are fetched with one read, and the records are cut out of it.
"""

from __future__ import annotations

import base64
import gzip
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitlens.llm.storage import fresh_dir, write_table

INDEX_SCHEMA = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload binary"
NO_ID = 1 << 127


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=NO_ID if page_id is None else page_id % 2**64)}>"


def page_of(identifier: str) -> int | None:
    number = uuid.UUID(identifier[1:-1]).int
    return None if number == NO_ID else number - 2**64 * (number >= 2**63)


def format_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; `refers_to` makes it a revisit, which carries no payload. `digest` is the payload's SHA-1 in hex."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "urn:unknown", safe="%/:?#[]@!$&'()*+,;=~")),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, with names in lower case, and the payload after the HTTP header."""
    head, rest = record.split(b"\r\n\r\n", 1)
    fields = {k.lower(): v for k, v in (line.split(": ", 1) for line in head.decode().split("\r\n")[1:])}
    return fields, rest[: int(fields["content-length"])].split(b"\r\n\r\n", 1)[1]


def write_archives(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Archive every page (`page_id`, `url`, `html`) and return the stored index, a row per record.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the
    largest id is a response and the others revisit it. A missing page has an
    empty payload, a missing URL is `urn:unknown`; rows repeating the largest id
    are all responses. Other columns are ignored.
    """
    folder = fresh_dir(pages, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    last = pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    roles = pages.join(last.where("n > 1").drop("n"), "digest", "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("last")), F.col("last"))
    roles = roles.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))

    def write(batches):
        files, path = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        name, stream, offset = f"{path}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                stream = stream or files.open_output_stream(name, compression=None)
                record = gzip.compress(format_record(page_id, url, payload, digest, refers_to, date), 4)
                stream.write(record)
                rows.append((name, offset, len(record), url, digest, page_id, "response" if refers_to is None else "revisit"))
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if stream:
            stream.close()

    names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return write_table(roles.mapInArrow(write, INDEX_SCHEMA), "archive-index")


def read_records(index: DataFrame, max_gap: int = 65_536, max_read: int = 8_388_608, task_bytes: int = 16_777_216) -> DataFrame:
    """Fetch the records of the given index rows: `page_id`, `url`, `record_type`, `refers_to`, `payload`.

    Ranges of one file at most `max_gap` bytes apart share a read of up to `max_read`
    bytes, or of one longer record. A revisit's payload is null. Repeated index rows
    give repeated records. The rows are dealt out by the archive bytes they stand for,
    about `task_bytes` to a task, as the index itself is small.
    """
    root = index.select("file", "offset", "length")
    folder = fresh_dir(index, "")

    def read(batches):
        files, _ = pa.fs.FileSystem.from_uri(folder)
        open_name, source = None, None

        def fetch(name, ranges):
            nonlocal open_name, source
            if name != open_name:
                open_name, source = name, files.open_input_file(name)
            start = ranges[0][0]
            data = source.read_at(max(o + n for o, n in ranges) - start, start)
            rows = []
            for offset, length in ranges:
                fields, payload = parse_record(gzip.decompress(data[offset - start : offset - start + length]))
                revisit = fields["warc-type"] == "revisit"
                refers_to = page_of(fields["warc-refers-to"]) if revisit else None
                rows.append((page_of(fields["warc-record-id"]), fields["warc-target-uri"], fields["warc-type"], refers_to, None if revisit else payload))
            types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["page_id", "url", "record_type", "refers_to", "payload"])

        for batch in batches:
            name, ranges = None, []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                end = sum(ranges[-1]) if ranges else 0
                if ranges and (file != name or offset - end > max_gap or offset + length - ranges[0][0] > max_read):
                    yield fetch(name, ranges)
                    ranges = []
                name = file
                ranges.append((offset, length))
            if ranges:
                yield fetch(name, ranges)

    tasks = (root.agg(F.sum("length")).first()[0] or 0) // task_bytes + 1
    return root.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)


def payload_facts(records: DataFrame) -> DataFrame:
    """Size and SHA-1 of every record's full payload, revisits by way of the response they refer to."""
    records = records.select("page_id", "url", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    records = write_table(records, "archive-records")
    own = records.where("record_type = 'response'")
    full = own.groupBy(F.col("page_id").alias("refers_to")).agg(F.first("payload_bytes").alias("payload_bytes"), F.first("payload_digest").alias("payload_digest"))
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest").join(full, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return own.select(columns).union(revisits.select(columns))
