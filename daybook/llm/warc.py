"""Web archives: writing captures as WARC records and assembling them again.

A capture is three records: the request, the response (or a revisit, when the
same payload is already archived) and metadata.  They name each other through
``WARC-Concurrent-To``.  Spark's text writer writes the records, with the blank
lines that end a WARC record as its line separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.storage import read_table, stored
from daybook.session import fresh_path, share_code

END = "\r\n\r\n"
RECORD = (
    "record_id string, type string, concurrent_to string, uri string, payload_digest string, "
    "payload_bytes long, payload binary, fields map<string,string>"
)
RECORD_ARROW = pa.schema(
    [
        *[(name, pa.string()) for name in ("record_id", "type", "concurrent_to", "uri", "payload_digest")],
        ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string())),
    ]
)


def sha1_base32(value: Column) -> Column:
    """Upper-case base32 of the SHA-1, as WARC digests are written."""
    digest = F.sha1(value)  # 40 hex digits: four groups of 5 bytes, each 8 base32 digits
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: str | Column, headers: dict[str, Column], block: Column) -> Column:
    """Text of a WARC record; headers that are null are left out, line breaks in them become spaces."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind)]
    lines += [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1F]+", " ")) for name, value in headers.items()]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archive(
    pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 64 << 20
) -> None:
    """Write each row of (page_id, url, html) as a capture into gzipped WARC files under ``path``.

    Of equal payloads of at least ``least_revisit_bytes`` bytes, the rows with the
    smallest page_id are stored as responses and the others as revisits without
    payload.  A null html is an empty payload, a null id comes after all others.
    Files hold about ``file_bytes`` before compression.
    """
    pages = pages.select(F.col("page_id").cast("string").alias("page_id"), F.col("page_id").alias("_order"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", sha1_base32(F.col("html")))
    firsts = stored(
        pages.groupBy("digest").agg(
            F.min("_order").alias("_first"), F.count("*").alias("_n"), F.max(F.octet_length("html")).cast("long").alias("_bytes")
        ),
        "warc-digests",
    )
    totals = firsts.agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") * (F.col("_bytes") + 1500)).alias("bytes")).first()
    captures_per_file = max(1, int(file_bytes * (totals["rows"] or 1) / (totals["bytes"] or 1)))
    copies = firsts.filter((F.col("_n") > 1) & (F.col("_bytes") >= least_revisit_bytes)).select(F.col("digest").alias("_digest"), "_first")
    revisit = F.col("_digest").isNotNull() & ~F.col("_order").eqNullSafe(F.col("_first"))
    captures = (
        pages.join(copies, F.col("digest") == F.col("_digest"), "left")
        .withColumn("_revisit", revisit)
        .withColumns({k: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")) for k in ("_id", "_request_id", "_metadata_id")})
    )
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(END), F.when(~F.col("_revisit"), F.col("html")).otherwise(""),
    )
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": F.col("url")}
    response = record(
        F.when(F.col("_revisit"), "revisit").otherwise("response"),
        {
            "WARC-Record-ID": F.col("_id"), **common,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
            "WARC-Profile": F.when(F.col("_revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "Content-Type": F.lit("application/http;msgtype=response"),
        },
        http,
    )
    request = record(
        "request",
        {"WARC-Record-ID": F.col("_request_id"), **common, "WARC-Concurrent-To": F.col("_id"), "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), F.coalesce(F.regexp_replace("url", r"[\x00-\x20]+", "%20"), F.lit("/")), F.lit(" HTTP/1.1" + END)),
    )
    metadata = record(
        "metadata",
        {"WARC-Record-ID": F.col("_metadata_id"), **common, "WARC-Concurrent-To": F.col("_id"), "Content-Type": F.lit("application/warc-fields")},
        F.concat(F.lit("page-id: "), F.coalesce("page_id", F.lit("")), F.lit("\r\n")),
    )
    (
        captures.select(F.explode(F.array(request, response, metadata)))
        .write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", 3 * captures_per_file).text(path)
    )


def header_lines(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def parse_records(archive: bytes, with_payload: bool) -> Iterator[dict]:
    """The records of one uncompressed WARC file, by their stated lengths."""
    at = 0
    while at < len(archive):
        start = archive.index(b"\r\n\r\n", at)
        headers = header_lines(archive[at:start])
        block = memoryview(archive)[start + 4 : start + 4 + int(headers["content-length"])]
        at = start + 4 + len(block) + 4
        found = {
            "record_id": headers.get("warc-record-id"), "type": headers["warc-type"], "uri": headers.get("warc-target-uri"),
            "concurrent_to": headers.get("warc-concurrent-to"),
        }
        if found["type"] in ("response", "revisit"):
            head = bytes(block[: 1 << 16]).partition(b"\r\n\r\n")[0]
            payload = block[len(head) + 4 :]
            found["fields"] = list(header_lines(head).items())
            if found["type"] == "response":
                found["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                found["payload_bytes"] = len(payload)
                found["payload"] = bytes(payload) if with_payload else None
            else:
                found["payload_digest"] = headers["warc-payload-digest"].removeprefix("sha1:")
                found["payload_bytes"] = int(dict(found["fields"])["content-length"])
        elif found["type"] == "metadata":
            found["fields"] = list(header_lines(bytes(block)).items())
        yield found


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """A row per record of the gzipped WARC files under ``path``.

    Digest and length of a response are taken from its payload, those of a
    revisit from its headers.  A file that ends inside a record raises an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_records(gzip.decompress(content.as_py()), with_payload):
                    rows.append(row)
                    size += len(row.get("payload") or b"") + 500
                    if size > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_ARROW)

    share_code(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, response, request, metadata``.

    Requests and metadata find their response or revisit through the record that
    they name as concurrent, directly or by way of another request or metadata
    record.  ``metadata`` is an array.  Parts that are missing are null, and
    records that name no known capture form one of their own.
    """
    is_main = F.col("type").isin("response", "revisit")
    via = records.filter(~is_main & F.col("concurrent_to").isNotNull()).select(
        F.col("record_id").alias("_via"), F.col("concurrent_to").alias("_main")
    )
    whole = F.struct("record_id", "type", "uri", "payload_digest", "payload_bytes", "payload", "fields")
    return (
        records.join(via, F.col("concurrent_to") == F.col("_via"), "left")
        .withColumn("capture_id", F.coalesce("_main", "concurrent_to", "record_id"))
        .groupBy("capture_id")
        .agg(
            F.first(F.when(is_main, whole), ignorenulls=True).alias("response"),
            F.first(F.when(F.col("type") == "request", F.struct("record_id", "uri")), ignorenulls=True).alias("request"),
            F.collect_list(F.when(F.col("type") == "metadata", F.struct("record_id", "fields"))).alias("metadata"),
        )
    )


def warc_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and say how each page is stored there."""
    path = fresh_path(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), path)
    records = stored(read_records(spark, path, with_payload=False), "warc-records")
    captures = stored(
        assemble_captures(records).select(
            F.get("metadata", F.lit(0))["fields"]["page-id"].try_cast("long").alias("page_id"),
            "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
            F.col("response.uri").alias("url"), F.col("request").isNotNull().alias("has_request"),
        ),
        "warc-captures",
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = captures.filter(~is_revisit).groupBy(F.col("payload_digest").alias("_digest")).agg(F.min("page_id").alias("_original"))
    revisits = captures.filter(is_revisit).join(stored(originals, "warc-originals"), F.col("payload_digest") == F.col("_digest"), "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return revisits.select(*columns, F.col("_original").alias("refers_to"), "url", "has_request").unionAll(
        captures.filter(~is_revisit).select(*columns, F.lit(None).cast("long").alias("refers_to"), "url", "has_request")
    )
