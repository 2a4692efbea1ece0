"""Web archives (WARC 1.1): write pages as records, and read records back whole.

A long record is cut into segments: the first names the record, continuation
records name it as their origin. Reading groups the continuations by origin, puts
them in order, checks the total length and undoes the chunked transfer encoding.
Records in one piece, nearly all of them, are decoded where they are read and never
shuffled.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import broadcast_if_small
from hirelens.plans.workspace import stored

LINE = b"\r\n"
RECORD_END = LINE + LINE
CHUNK_BYTES = 4096
# Records are handed to Spark's writer in volumes of about this size, and a file has at most so many.
VOLUME_BYTES = 1 << 20
VOLUMES_PER_FILE = 64
BATCH_BYTES = 16 << 20
IN_HEADERS = "/:?#[]@!$&'()*+,;=%-._~"

FIELDS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("key", pa.string()),
        ("uri", pa.string()),
        ("refers_to", pa.string()),
        ("content_type", pa.string()),
        ("digest", pa.string()),
        ("segment", pa.int64()),
        ("origin", pa.string()),
        ("total", pa.int64()),
        ("blocks", pa.list_(pa.binary())),
    ]
)
RECORDS = (
    "key string, uri string, record_type string, payload binary, payload_bytes long, payload_digest string, "
    "refers_to string, intact boolean"
)


# ----------------------------------------------------------------- writing


def chunked(payload: bytes) -> bytes:
    """``payload`` in HTTP's chunked transfer encoding."""
    chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def _record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    fields = fields | {"Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + LINE + block + RECORD_END


def record_segments(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The record of one page, in as many segments as its length needs."""

    def text(name: str) -> str | None:
        # Keys are read back as they were; addresses keep the escapes they have.
        return None if page[name] is None else quote(page[name], safe="/:" if "key" in name else IN_HEADERS)

    record_id = f"<urn:uuid:{uuid.uuid4()}>"
    fields = {
        "WARC-Type": "response" if page["payload"] is not None else "revisit",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": text("uri"),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Record-Key": text("key"),
    }
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if page["payload"] is None:
        same = {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To-Target-URI": text("same_uri"),
            "Refers-To-Key": text("same_key"),
        }
        yield _record(fields | same, head + b"Content-Length: %d\r\n\r\n" % page["size"])
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(page["payload"])
    if len(block) <= segment_bytes:
        yield _record(fields, block)
        return
    yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": date,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if start + segment_bytes >= len(block) else None,
        }
        yield _record(more, block[start : start + segment_bytes])


def write_archives(
    pages: DataFrame, path: str, key: Column, uri: Column, payload: Column, segment_bytes: int, min_shared_bytes: int = 1000
) -> None:
    """Write one record per row of ``pages`` to WARC files in the new folder ``path``.

    Of rows with equal payloads of at least ``min_shared_bytes``, that with the
    largest ``key`` becomes a response with the payload, and the others revisits
    that refer to it. Shorter payloads are always written. A null payload counts as
    empty, and null keys come before all others. Repeated rows have a record each;
    if such a row has its payload's largest key, all its copies are responses.

    The files are gzip-compressed and bear Spark's names (``part-….txt.gz``). A
    record's key stands in a field of its own, ``Record-Key``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        key.alias("key"), uri.cast("string").alias("uri"), F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload")
    ).withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    shared = (
        rows.where(F.col("size") >= min_shared_bytes)
        .groupBy(F.col("digest").alias("of_digest"), F.col("size").alias("of_size"))
        .agg(F.max(F.struct("key", "uri")).alias("same"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    shared = broadcast_if_small(stored(shared, "archive-copies"))
    rows = rows.join(shared, (F.col("digest") == F.col("of_digest")) & (F.col("size") == F.col("of_size")), "left")
    is_revisit = F.col("same").isNotNull() & ~F.col("key").eqNullSafe(F.col("same.key"))
    rows = rows.select(
        F.col("key").cast("string").alias("key"),
        "uri",
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        "digest",
        "size",
        F.col("same.key").cast("string").alias("same_key"),
        F.col("same.uri").alias("same_uri"),
    )

    def volumes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume = bytearray()
        for batch in batches:
            for page in batch.to_pylist():
                for record in record_segments(page, date, segment_bytes):
                    volume += record
                    if len(volume) >= VOLUME_BYTES:
                        yield pa.RecordBatch.from_pydict({"volume": [bytes(volume.removesuffix(RECORD_END))]})
                        volume = bytearray()
        if volume:
            yield pa.RecordBatch.from_pydict({"volume": [bytes(volume.removesuffix(RECORD_END))]})

    # The writer puts the last record's end after each volume.
    files = rows.mapInArrow(volumes, "volume binary").select(F.col("volume").cast("string"))
    options = {"lineSep": RECORD_END.decode(), "compression": "gzip", "maxRecordsPerFile": VOLUMES_PER_FILE}
    files.write.options(**options).text(path)


# ----------------------------------------------------------------- reading


def dechunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer encoding; ``ValueError`` if it is cut short."""
    chunks, at = [], 0
    while True:
        line_end = body.index(LINE, at)
        size = int(body[at:line_end].partition(b";")[0], 16)
        at = line_end + 2 + size
        if not size:
            return b"".join(chunks)
        if body[at : at + 2] != LINE:
            raise ValueError("a chunk is cut short")
        chunks.append(body[line_end + 2 : at])
        at += 2


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def archived_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, segments each on their own."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    at = 0
    while (head_end := data.find(RECORD_END, at)) >= 0:
        fields = _headers(data[at:head_end])
        start = head_end + 4
        at = start + int(fields["content-length"])

        def number(name: str) -> int | None:
            return int(fields[name]) if name in fields else None

        def text(name: str) -> str | None:
            return unquote(fields[name]) if name in fields else None

        yield {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "key": text("record-key"),
            "uri": fields.get("warc-target-uri"),
            "refers_to": text("refers-to-key"),
            "content_type": fields.get("content-type"),
            "digest": fields.get("warc-payload-digest"),
            "segment": number("warc-segment-number"),
            "origin": fields.get("warc-segment-origin-id"),
            "total": number("warc-segment-total-length"),
            "blocks": [data[start:at]],
        }
        at += len(RECORD_END)


def decoded_record(record: dict) -> dict:
    """Payload, its length and digest, and whether they agree with the record."""
    block = None if record["blocks"] is None else b"".join(record["blocks"])
    stated = (record["digest"] or "").removeprefix("sha1:") or None
    result = {name: record[name] for name in ("key", "uri", "record_type", "refers_to")}
    result |= {"payload": None, "payload_bytes": None, "payload_digest": stated, "intact": False}
    if block is None:
        return result
    headers: dict[str, str] = {}
    if (record["content_type"] or "").startswith("application/http"):
        head, _, block = block.partition(RECORD_END)
        headers = _headers(head)
    if record["record_type"] == "revisit":
        size = headers.get("content-length")
        return result | {"payload_bytes": None if size is None else int(size), "intact": True}
    try:
        payload = dechunked(block) if headers.get("transfer-encoding", "").lower() == "chunked" else block
    except ValueError:
        return result
    digest = hashlib.sha1(payload).hexdigest()
    return result | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "intact": stated in (None, digest),
    }


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """``rows`` in batches whose texts stay within a bounded size."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row.get("payload") or b"") + sum(map(len, row.get("blocks") or []))
        if size >= BATCH_BYTES or len(batch) >= 10_000:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in ``path``, put together from their segments.

    Returns ``key, uri, record_type, payload, payload_bytes, payload_digest,
    refers_to`` and ``intact``. A revisit has no payload; its length and digest are
    those of the payload it refers to. A record is not ``intact``, and has no
    payload, if a segment is missing or there twice, if the total length is not as
    stated, or if the body is cut short. A payload that doesn't fit its stated digest
    isn't intact either. Each file and each record must fit in a task's memory.
    """
    decoded_schema = pa.schema(
        [
            ("key", pa.string()),
            ("uri", pa.string()),
            ("record_type", pa.string()),
            ("payload", pa.binary()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("refers_to", pa.string()),
            ("intact", pa.bool_()),
        ]
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for content in batch["content"]:
                yield from archived_records(content.as_py())

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((decoded_record(r) for r in records(batches) if r["segment"] is None), decoded_schema)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((r for r in records(batches) if r["segment"] is not None), FIELDS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((decoded_record(r) for batch in batches for r in batch.to_pylist()), decoded_schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    parts = files.mapInArrow(
        segments,
        "record_id string, record_type string, key string, uri string, refers_to string, content_type string, "
        "digest string, segment long, origin string, total long, blocks array<binary>",
    )
    first = {name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in FIELDS.names[1:7]}
    part = F.struct("segment", F.col("blocks")[0].alias("block"))
    joined = parts.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *first.values(), F.max("total").alias("total"), F.array_sort(F.collect_list(part)).alias("parts")
    )
    length = F.aggregate("parts", F.lit(0).cast("long"), lambda sum_, p: sum_ + F.octet_length(p["block"]))
    in_order = F.col("parts.segment") == F.sequence(F.lit(1).cast("long"), F.size("parts").cast("long"))
    reassembled = joined.select(
        *first, F.when(in_order & (length == F.col("total")), F.col("parts.block")).alias("blocks")
    ).mapInArrow(decode, RECORDS)
    return files.mapInArrow(whole, RECORDS).union(reassembled)
