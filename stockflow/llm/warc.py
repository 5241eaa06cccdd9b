"""Web archives (WARC 1.1) of crawled pages: the same files for the same pages.

Records are sorted by page_id over all files. The pages are cut into stretches of about
equal size, which follow from the pages alone. Each stretch is written by one task, and a
file ends once its compressed size reaches a limit or its stretch ends, so names and bytes don't depend on
how Spark has dealt the rows. Every record is a gzip member of its own. Headers and
digests are made anew from the page. A page whose payload equals that of a page
with a smaller page_id is a revisit record without the payload.

Tasks write under temporary names. When all have ended, the files listed in the
manifest get their final names, and the manifest is written last: a folder with
a manifest is complete, and files of lost tasks are never in it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stockflow.llm.files import one_task_each, publish, read_stream, write_stream
from stockflow.llm.words import sized_slices
from stockflow.runtime import stored

FILE_BYTES = 1 << 26
#: Bytes of pages in a stretch at least, and stretches at most, whose first page_ids go to all tasks.
STRETCH_BYTES = 1 << 23
MOST_STRETCHES = 1 << 16
#: What a record takes besides the page.
HEADER_BYTES = 500
#: Smaller payloads are always stored, as a revisit record wouldn't save anything.
MIN_REVISIT_BYTES = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, temporary string, records bigint, bytes bigint"
RECORDS = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string, file string"


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:sha256:{digest}>" if page_id is None else f"<urn:page:{page_id}>"


def page_number(name: str) -> int | None:
    """The page_id in a record's name; pages without one are named by their payload."""
    kind, number = name.strip("<>").removeprefix("urn:").split(":")
    return int(number) if kind == "page" else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. White space in an address is percent-encoded."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    address = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or record_id(page_id, digest)[1:-1])
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id, digest)),
        ("WARC-Date", date),
        ("WARC-Target-URI", address),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
    ]
    if refers_to is not None:
        headers += [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", record_id(refers_to, digest))]
    headers += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def first_pages(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the payloads that a page with a smaller page_id has too."""
    small = pages.where(F.octet_length("html") >= MIN_REVISIT_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    firsts = small.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
    firsts = firsts.where(F.col("refers_to") < F.col("_last")).drop("_last")
    return small.join(firsts, "digest").where(F.col("page_id") > F.col("refers_to")).select("page_id", "digest", "refers_to").distinct()


def stretch_starts(pages: DataFrame) -> np.ndarray:
    """The first page_id of each stretch of pages."""
    sizes = pages.where(F.col("page_id").isNotNull()).groupBy("page_id").agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + HEADER_BYTES).alias("size"))
    slices = stored(sizes.repartitionByRange("page_id").withColumn("slice", F.spark_partition_id()), "page-sizes")
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = slices.groupBy("slice").agg(F.sum("size").alias("total"))  # one row for each task
    before = totals.select("slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    size = max(STRETCH_BYTES, (totals.agg(F.sum("total")).first()[0] or 0) // MOST_STRETCHES)
    at = F.col("before") + F.sum("size").over(Window.partitionBy("slice").orderBy("page_id")) - F.col("size")
    starts = slices.join(before, "slice").select("page_id", F.floor(at / size).alias("stretch")).groupBy("stretch").agg(F.min("page_id").alias("start"))
    return np.array(sorted(r.start for r in starts.select("start").collect()), np.int64)


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) to `folder`; returns the manifest.

    A null or empty html is an empty payload. Payloads under 100 bytes are
    never revisits. Repeated rows with the smallest page_id of their payload
    are all responses. A page without an address gets one from its page_id.
    Rows without a page_id come first; they are responses, named by their payload. An empty table
    gives an empty manifest. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt = uuid.uuid4().hex
        files: list[list] = []
        out, stretch, page, firsts = None, None, None, {}
        for batch in sized_slices(batches, "html", 1 << 24):
            for number, page_id, url, html, digest, first, is_page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if page_id != page:
                    page, firsts = page_id, {}
                if not is_page:  # comes before the page that it is about
                    firsts[digest] = first
                    continue
                if number != stretch:
                    stretch, place = number, 0
                    if out:
                        out.close()
                    out = None
                if out is None:
                    name = f"pages-{stretch:06d}-{place:04d}.warc.gz"
                    files.append([f"{folder}/{name}", f"{folder}/_temporary/{attempt}/{name}", 0, 0])
                    out, place = write_stream(files[-1][1]), place + 1
                payload = (html or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                data = record(page_id, url, payload, digest, firsts.get(digest), date)
                out.write(data)
                files[-1][2] += 1
                files[-1][3] += len(data)
                if files[-1][3] >= file_bytes:
                    out.close()
                    out = None
        if out:
            out.close()
        if files:
            yield pa.record_batch(list(map(pa.array, zip(*files, strict=True))), ["path", "temporary", "records", "bytes"])

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for final, temporary in zip(batch.column("path").to_pylist(), batch.column("temporary").to_pylist(), strict=True):
                publish(temporary, final)
            yield batch

    starts = pages.sparkSession.sparkContext.broadcast(stretch_starts(pages))

    @F.arrow_udf(LongType())
    def stretch_of(page_ids: pa.Array) -> pa.Array:
        known = page_ids.fill_null(-(2**63)).to_numpy()
        return pa.array(np.maximum(np.searchsorted(starts.value, known, "right") - 1, 0))

    page_id, none = F.col("page_id").cast("bigint").alias("page_id"), F.lit(None).cast("string")
    rows = pages.select(page_id, "url", "html", none.alias("digest"), F.lit(None).cast("bigint").alias("refers_to"), F.lit(True).alias("is_page"))
    marks = first_pages(pages).select(page_id, none.alias("url"), none.alias("html"), "digest", "refers_to", F.lit(False).alias("is_page"))
    dealt = rows.unionByName(marks).select(stretch_of("page_id").alias("stretch"), "*")
    ordered = dealt.repartition("stretch").sortWithinPartitions("stretch", "page_id", "is_page", "url", F.xxhash64("html"))
    staged = f"{folder}/_temporary/manifest"
    ordered.mapInArrow(write, MANIFEST).write.parquet(staged)
    files = pages.sparkSession.read.schema(MANIFEST).parquet(staged)
    files.mapInArrow(rename, MANIFEST).drop("temporary").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema("path string, records bigint, bytes bigint").parquet(f"{folder}/manifest")


def read_members(uri: str) -> Iterator[bytes]:
    """The records of a file, one at a time."""
    with read_stream(uri) as file:
        data, unzip, record_data = b"", zlib.decompressobj(31), io.BytesIO()
        while data or (data := file.read(1 << 20)):
            record_data.write(unzip.decompress(data))
            data = b""
            if unzip.eof:
                yield record_data.getvalue()
                data, unzip, record_data = unzip.unused_data, zlib.decompressobj(31), io.BytesIO()
        if record_data.tell():
            raise ValueError(f"{uri} ends within a record")


def parsed(data: bytes) -> tuple:
    """The columns of `RECORDS` but the file; a response's payload digest is checked."""
    head, _, block = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    kind, first = headers["WARC-Type"], headers.get("WARC-Refers-To")
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{headers['WARC-Record-ID']} is damaged")
    return page_number(headers["WARC-Record-ID"]), size, digest, kind, first and page_number(first), headers["WARC-Target-URI"]


def read_archives(manifest: DataFrame) -> DataFrame:
    """One row for each record in the files of a manifest."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c.split()[0], pa.int64() if c.endswith("bigint") else pa.string()) for c in RECORDS.split(", ")])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                for some in batched(((*parsed(data), path) for data in read_members(path)), 10_000):
                    columns = zip(zip(*some, strict=True), schema.types, strict=True)
                    yield pa.record_batch([pa.array(c, t) for c, t in columns], schema=schema)

    return one_task_each(manifest.select("path")).mapInArrow(read, RECORDS)
