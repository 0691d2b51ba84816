"""Web archives: write pages as WARC records, index the archives, read chosen records back.

Records are text, so Spark's text writer writes the archives: its line
separator is the blank lines that end a record.  The task commit of that writer
covers lost executors.  The index has one row per record with its file, offset,
length, URL and digest.  A read picks records from the index alone, sorts them
by place, and fetches neighbours in one range of bytes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bramble.llm.tables import read, whole_text
from bramble.session import scratch_path, stored

#: Payloads from this size on are stored once; equal ones refer to the stored record.
REVISIT_BYTES = 1000
#: Records at most this far apart are fetched together, up to a range of ``RANGE_BYTES``.
GAP_BYTES, RANGE_BYTES = 64 << 10, 8 << 20

_END = "\r\n\r\n"
_INDEX = "file string, at long, length long, record_type string, page_id long, refers_to long, url string, payload_digest string"
_PAYLOAD = "page_id long, payload_bytes long, payload_digest string"


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to WARC files under ``path``.

    Of the rows with equal payloads of ``REVISIT_BYTES`` or more, the one with
    the largest id is a full response and the others are revisits that refer to
    it.  A null page is an empty one.  Repeated rows with the largest id are all
    responses; a row without an id is one only if its whole group has none.
    """
    html = whole_text("html")
    known = pages.select("page_id", F.sha1(F.encode(html, "UTF-8")).alias("digest"), F.octet_length(html).alias("bytes"))
    known = known.where(F.col("bytes") >= REVISIT_BYTES)
    groups = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = stored(known.join(groups, "digest").where(~F.coalesce(F.col("page_id") == F.col("refers_to"), F.col("refers_to").isNull()))
                   .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct(), "revisits")
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    rows = rows.join(again, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit(_END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _record_id(F.col("page_id"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()),
                                           "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to")))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", _END).text(path)


def _open(file: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", file))
    return system.open_input_file(path)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page(record_id: str | None) -> int | None:
    number = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(number[1]) if number else None


def _records(file: str) -> Iterator[dict]:
    """The index rows of one archive: headers are read, payloads are skipped."""
    with _open(file) as archive:
        size, at = archive.size(), 0
        start, buffer = 0, b""
        while at < size:
            cut, want = -1, 1 << 20
            while cut < 0:
                if at >= start:
                    cut = buffer.find(_END.encode(), at - start)
                if cut < 0:
                    archive.seek(at)
                    start, buffer, want = at, archive.read(want), 2 * want
            head = buffer[at - start:cut]
            fields = _fields(head)
            length = len(head) + 4 + int(fields["Content-Length"])
            yield {"file": file, "at": at, "length": length, "record_type": fields["WARC-Type"],
                   "page_id": _page(fields["WARC-Record-ID"]), "refers_to": _page(fields.get("WARC-Refers-To")),
                   "url": fields.get("WARC-Target-URI"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
            at += length + len(_END)


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``; each file is scanned by one task."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("path").to_pylist():
                rows = list(_records(file))
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    whole, text = pa.int64(), pa.string()
    schema = pa.schema([("file", text), ("at", whole), ("length", whole), ("record_type", text), ("page_id", whole),
                        ("refers_to", whole), ("url", text), ("payload_digest", text)])
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path")
    return files.mapInArrow(scan, _INDEX)


def _ranges(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Runs of rows, in order of place, that one read can fetch."""
    run: list[dict] = []
    for row in rows:
        if run and (row["file"] != run[0]["file"] or row["at"] - run[-1]["at"] - run[-1]["length"] > GAP_BYTES
                    or row["at"] + row["length"] - run[0]["at"] > RANGE_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_payloads(chosen: DataFrame) -> DataFrame:
    """Size and digest of the payload of each ``chosen`` response of the index, read from the archives.

    A payload that does not match the digest in its header stops the job.
    """
    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for run in _ranges(batch.to_pylist()):
                with _open(run[0]["file"]) as archive:
                    archive.seek(run[0]["at"])
                    data = archive.read(run[-1]["at"] + run[-1]["length"] - run[0]["at"])
                for row in run:
                    record = data[row["at"] - run[0]["at"]:][:row["length"]]
                    payload = record.split(_END.encode(), 2)[2]
                    if hashlib.sha1(payload).hexdigest() != row["payload_digest"]:
                        raise ValueError(f"damaged record at {row['at']} of {row['file']}")
                    out.append({"page_id": row["page_id"], "payload_bytes": len(payload), "payload_digest": row["payload_digest"]})
            yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    total = chosen.agg(F.sum("length")).first()[0] or 0
    placed = chosen.select("file", "at", "length", "page_id", "payload_digest").repartitionByRange(
        1 + total // (2 * RANGE_BYTES), "file", "at").sortWithinPartitions("file", "at")
    return placed.mapInArrow(fetch, _PAYLOAD)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and describe every record as read back from the archives."""
    path = scratch_path(spark, "warc")
    write_archives(read(spark, data_dir, "pages"), path)
    index = stored(index_archives(spark, path), "warc-index")
    responses = stored(read_payloads(index.where("record_type = 'response'")), "warc-payloads")
    sizes = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct()
    revisits = index.where("record_type = 'revisit'").join(sizes, ["refers_to", "payload_digest"], "left")
    return responses.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")).unionByName(
        revisits.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
