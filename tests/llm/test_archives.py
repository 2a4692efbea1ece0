"""Round trips through archives, and archives with damaged records."""

from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from hirelens.llm.archives import RECORD_END, archived_records, chunked, dechunked, read_archives, write_archives


def archive(spark, folder: str, rows: list[tuple], segment_bytes: int = 1500):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("extra"))
    write_archives(pages, folder, F.col("page_id"), F.col("url"), F.col("html"), segment_bytes)
    return read_archives(spark, folder)


def test_every_page_comes_back(spark, scratch):
    long, shared, tricky = "ß" * 40_000, "x" * 1000, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n" * 50
    rows = [(1, "http://a.example/?q=ü\r\nX: y", "short"), (2, None, "short"), (3, "u3", None), (4, "u4", "")]
    rows += [(10 + i, f"u{i}", shared) for i in range(5)] + [(20, "u20", long), (21, "u21", long), (22, "u22", tricky)]
    rows += [(None, "u30", "y" * 2000), (30, "u31", "y" * 2000), (40, "u40", "z" * 999), (41, "u41", "z" * 999)]
    rows += [(None, None, None)] * 2
    responses = {shared: 14, long: 21, "y" * 2000: 30}
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers_to = responses.get(html) if responses.get(html) != page_id else None
        kind = "revisit" if refers_to else "response"
        stored = None if refers_to else payload
        expected.append((page_id, kind, stored, len(payload), hashlib.sha1(payload).hexdigest(), refers_to, True))
    found = archive(spark, f"{scratch}/pages", rows).select(
        F.col("key").cast("long"), "record_type", "payload", "payload_bytes", "payload_digest", F.col("refers_to").cast("long"), "intact"
    )
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in row) for row in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert archive(spark, f"{scratch}/none", []).collect() == []


def test_damaged_records_are_found(spark, scratch):
    archive(spark, f"{scratch}/whole", [(i, f"u{i}", f"{i}" * 4000) for i in range(1, 5)])
    data = b"".join(gzip.decompress(p.read_bytes()) for p in sorted(Path(f"{scratch}/whole").glob("part-*")))
    records = [b"WARC/1.1" + r.removesuffix(RECORD_END) for r in data.split(b"WARC/1.1")[1:]]

    def segment(page: int, number: int) -> bytes:
        [found] = [r for r in records if f"{page}".encode() * 500 in r and b"Segment-Number: %d" % number in r]
        return found

    # Made-up damage: page 1 lacks its second segment, page 2 has it twice, page 3 states another length.
    records.remove(segment(1, 2))
    records.append(segment(2, 2))
    last = segment(3, 3)
    records[records.index(last)] = last.replace(b"Total-Length: 4", b"Total-Length: 5")
    # Segments of different files belong together as well.
    Path(f"{scratch}/damaged").mkdir()
    for i, part in enumerate((records[::2], records[1::2])):
        Path(f"{scratch}/damaged/{i}.warc").write_bytes(b"".join(r + RECORD_END for r in part))
    found = {r["key"]: r for r in read_archives(spark, f"{scratch}/damaged").collect()}
    assert {key: r["intact"] for key, r in found.items()} == {"1": False, "2": False, "3": False, "4": True}
    assert found["1"]["payload"] is None and bytes(found["4"]["payload"]) == b"4" * 4000


def test_chunks():
    assert dechunked(chunked(b"a" * 10_000)) == b"a" * 10_000
    assert dechunked(b"3;name=value\r\nabc\r\n0\r\nTrailer: x\r\n\r\n") == b"abc"
    for cut in (b"5\r\nabc", b"3\r\nabc", b""):
        try:
            dechunked(cut)
        except ValueError:
            continue
        raise AssertionError(cut)
    assert list(archived_records(b"")) == []
