"""Web archives (WARC 1.1): writing captures of pages, and reading them back as transactions.

A capture is a request, a response and a metadata record. The request and the metadata name the
response they belong to in WARC-Concurrent-To. A page whose payload was archived before gets a
revisit record that refers to the earlier response and holds no payload.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import corpus_table, stored
from tallyhouse.session import run_folder

END = "\r\n"
#: Payloads from this many bytes on are stored once.
LEAST_REVISITED_BYTES = 100
#: Bounds an archive file, which is read by one task.
CAPTURES_PER_FILE = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(kind: str, page_id: Column, row: Column | None = None) -> Column:
    """``row`` tells rows apart that share a page_id and a payload; the one that others refer to has none."""
    parts = [F.lit(kind), page_id.cast("string"), F.col("digest"), *([] if row is None else [row.cast("string")])]
    hexes = F.md5(F.concat_ws("|", *parts).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(hexes, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """A record's text without the two line breaks that end it. Headers that are NULL are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)) for name, value in headers.items()]
    return F.concat(F.lit(f"WARC/1.1{END}"), F.concat_ws("", *lines), F.lit("Content-Length: "),
                    F.octet_length(block).cast("string"), F.lit(END * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) as uncompressed WARC files in the new folder ``path``.

    Payloads are UTF-8; NULL is an empty one. Of equal payloads of ``LEAST_REVISITED_BYTES`` or more, the
    one with the smallest page_id is a response and the others revisit it. White space and control
    characters in URLs are written as %20. Only groups of equal payloads are joined to the pages.

    Every row is a capture of its own, also where rows repeat or lack a page_id. If several rows share the smallest
    page_id and the payload, all are responses, and revisits name that page but no single record.
    """
    payload = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"),
                           F.coalesce("html", F.lit("")).alias("html"))
    digested = payload.withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    firsts = stored(digested.where(F.col("bytes") >= LEAST_REVISITED_BYTES)
                    .groupBy("digest", "page_id").agg(F.count("*").alias("rows"))
                    .groupBy("digest").agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "rows"))).alias("least"),
                                           F.sum("rows").alias("n"))
                    .where("n > 1 AND least IS NOT NULL")
                    .select("digest", F.col("least.page_id").alias("first"), (F.col("least.rows") == 1).alias("is_one_row")),
                    "archive-repeated-payloads")
    marked = digested.join(firsts, "digest", "left").withColumn(
        "refers_to", F.expr("CASE WHEN first IS NOT NULL AND NOT (page_id <=> first) THEN first END")).withColumn(
        "row", F.monotonically_increasing_id())

    revisit, digest = F.col("refers_to").isNotNull(), F.concat(F.lit("sha256:"), F.col("digest"))
    row = F.when(F.col("is_one_row") & F.col("refers_to").isNull(), None).otherwise(F.col("row"))  # NULL is left out
    response_id = _record_id("response", F.col("page_id"), row)
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("bytes").cast("string"), F.lit(END * 2))
    response = _record({
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": response_id, **common,
        "WARC-Payload-Digest": digest, "WARC-Profile": F.when(revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(revisit & F.col("is_one_row"), _record_id("response", F.col("refers_to"))),
        "Content-Type": F.lit("application/http;msgtype=response")},
        F.concat(http, F.when(revisit, "").otherwise(F.col("html"))))
    host = F.coalesce(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract("url", "^[a-zA-Z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    request = _record({
        "WARC-Type": F.lit("request"), "WARC-Record-ID": _record_id("request", F.col("page_id"), row), **common,
        "WARC-Concurrent-To": response_id, "Content-Type": F.lit("application/http;msgtype=request")},
        F.concat(F.lit("GET "), F.when(target == "", "/").otherwise(target), F.lit(f" HTTP/1.1{END}Host: "), host, F.lit(END * 2)))
    metadata = _record({
        "WARC-Type": F.lit("metadata"), "WARC-Record-ID": _record_id("metadata", F.col("page_id"), row), **common,
        "WARC-Concurrent-To": response_id, "Content-Type": F.lit("application/warc-fields")},
        F.concat_ws("", *(F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit(END)) for name, column in (
            ("page-id", "page_id"), ("payload-bytes", "bytes"), ("refers-to-page-id", "refers_to")))))
    (marked.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", END * 2).option("maxRecordsPerFile", 3 * CAPTURES_PER_FILE).text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a plain or gzipped archive file."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode().split(END)
        if end < 0 or not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, at = end + 4, end + 8 + int(headers["content-length"])
        if len(data) < at - 4:
            raise ValueError(f"the WARC record before byte {at} is cut off")
        yield headers, data[start:at - 4]


_RECORD = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("concurrent_to", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("http_head", pa.string()), ("payload", pa.binary())])
_HEADERS = ["warc-record-id", "warc-type", "warc-target-uri", "warc-concurrent-to", "warc-refers-to", "warc-payload-digest"]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive files in a folder: identifiers, the HTTP head if it has one, and the
    payload (of other records the whole block). A damaged file raises an error."""
    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for archive in batch.column(0):
                rows, held = [], 0
                for headers, block in parse_records(archive.as_py()):
                    is_http = headers.get("content-type", "").startswith("application/http")
                    head, _, payload = block.partition(b"\r\n\r\n") if is_http else (None, b"", block)
                    rows.append([*map(headers.get, _HEADERS), head and head.decode("latin-1"), payload])
                    held += len(block)
                    if held > 1 << 24:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(batches, "record_id string, record_type string, target_uri string, concurrent_to string, "
                                     "refers_to string, payload_digest string, http_head string, payload binary")


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORD, strict=True)],
                                      schema=_RECORD)


def transactions(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, and the structs ``response``, ``request`` and ``metadata``.

    Requests and metadata join the response or revisit that their concurrent-to identifier names, and
    are NULL where there is none. Records repeated under one identifier count once.
    """
    def part(name: str, condition: str, key: str) -> DataFrame:
        chosen = records.where(condition).dropDuplicates([key])
        return chosen.select(F.col(key).alias("record_id"), F.struct(*records.columns).alias(name))

    return (part("response", "record_type IN ('response', 'revisit')", "record_id")
            .join(part("request", "record_type = 'request'", "concurrent_to"), "record_id", "left")
            .join(part("metadata", "record_type = 'metadata'", "concurrent_to"), "record_id", "left"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's capture.

    Sizes and digests of responses are taken from the payloads read; those of revisits, which have
    none, from what their records say of it.
    """
    path = run_folder(spark, "web-archive")
    write_archives(corpus_table(spark, folder, "pages"), path)
    records = (read_archives(spark, path)
               .withColumn("bytes", F.octet_length("payload").cast("long"))
               .withColumn("digest", F.when(F.col("record_type") == "response", F.sha2("payload", 256))
                           .otherwise(F.substring_index("payload_digest", ":", -1)))
               .withColumn("fields", F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")))
               .drop("payload"))

    def number(name: str) -> Column:
        return F.regexp_extract("metadata.fields", rf"(?m)^{name}: (-?\d+)", 1).try_cast("long")

    revisit = F.col("response.record_type") == "revisit"
    return transactions(records).select(
        number("page-id").alias("page_id"),
        F.when(revisit, number("payload-bytes")).otherwise(F.col("response.bytes")).alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        number("refers-to-page-id").alias("refers_to"), F.col("response.target_uri").alias("url"))
