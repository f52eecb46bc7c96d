"""Web captures as WARC archives: writing them, reading them back, and assembling one row per capture.

A capture is a transaction of three records: the request, the response (or a
revisit that refers to an equal earlier payload) and metadata.  The request and
the metadata name the response in WARC-Concurrent-To; ``captures`` joins the
three on that identifier.

Records end with two line breaks, so Spark's text writer writes the archives and
any storage that Spark reaches can hold them.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import read_documents, stored
from kestrel.session import new_job_dir

BREAK = "\r\n"
LEAST_REVISITED = 1000  # bytes from which an equal payload is stored once
RECORDS_PER_FILE = 3000
SPREAD = 32  # parts into which the pages of one payload are dealt
_RECORD = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, "
           "payload_bytes long, payload binary, fields map<string,string>")


def _record_id(kind: str, digest: Column, page_id: Column, copy: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(kind), digest, page_id, copy))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: dict[str, Column], content_type: str, block: Column) -> Column:
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
             *[F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()],
             F.lit(f"Content-Type: {content_type}"), F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    # Headers without a value are null and left out.
    return F.concat(F.concat_ws(BREAK, *lines), F.lit(BREAK * 2), block)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write three records per row of ``pages`` (page_id, url, html) to gzipped archives below ``path``.

    Of equal payloads of at least LEAST_REVISITED bytes, the one with the
    largest page_id is stored and the others are revisits of it.  A null html is
    an empty payload; repeated rows are captures of their own.  The pages have no
    capture time, so every record is dated to the epoch.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"),
                        F.regexp_replace("url", "[\\x00-\\x20]+", "%20").alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    # Payloads find their equals by digest alone and move once, by page and digest.
    same = rows.where(F.octet_length("html") >= LEAST_REVISITED).select("page_id", "page", "digest")
    stored_in = same.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select("digest", "stored_id", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    equal = same.select("page", "digest", F.pmod(F.xxhash64("page"), F.lit(SPREAD)).cast("int").alias("part")).distinct() \
        .join(stored_in, ["digest", "part"]).select("page", "digest", "stored_id")
    rows = rows.join(equal, ["page", "digest"], "left") \
        .withColumn("copy", F.row_number().over(Window.partitionBy("page", "digest").orderBy("url")))
    revisit = F.col("stored_id").isNotNull() & ~F.struct("page_id", "copy").eqNullSafe(F.struct("stored_id", F.lit(1).alias("copy")))
    own, page, copy = F.col("digest"), F.col("page_id").cast("string"), F.col("copy").cast("string")
    main_id = _record_id("response", own, page, copy)
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK * 2}"), F.when(revisit, "").otherwise(F.col("html")))
    main = _record(F.when(revisit, "revisit").otherwise("response"), main_id, {
        "WARC-Target-URI": F.col("url"), "WARC-Payload-Digest": F.concat(F.lit("sha1:"), own),
        "WARC-Refers-To": F.when(revisit, _record_id("response", own, F.col("stored_id").cast("string"), F.lit("1"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    }, "application/http; msgtype=response", http)
    linked = {"WARC-Target-URI": F.col("url"), "WARC-Concurrent-To": main_id}
    request = _record("request", _record_id("request", own, page, copy), linked, "application/http; msgtype=request",
                      F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{BREAK * 2}")))
    about = F.concat_ws(BREAK, F.concat(F.lit("page-id: "), page))
    metadata = _record("metadata", _record_id("metadata", own, page, copy), linked, "application/warc-fields", F.concat(about, F.lit(BREAK)))
    rows.select(F.explode(F.array(request, main, metadata)).alias("value")).write \
        .option("lineSep", BREAK * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The records of one archive, by their declared lengths, whatever their blocks hold."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        header = dict(line.split(": ", 1) for line in data[at:end].decode().split(BREAK)[1:])
        start = end + 4
        at = start + int(header["Content-Length"])
        block, kind, fields = data[start:at], header["WARC-Type"], None
        payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
        if kind == "metadata":
            fields = {k: v for k, _, v in (line.partition(": ") for line in block.decode().splitlines() if line)}
        digest = header.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
        if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {header['WARC-Record-ID']}")
        yield (header["WARC-Record-ID"], kind, header.get("WARC-Concurrent-To"), header.get("WARC-Refers-To"), header.get("WARC-Target-URI"),
               digest, None if payload is None else len(payload), payload, fields)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives below ``path``; a damaged payload is an error."""
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def run(batches):
        for b in batches:
            for content in b["content"]:
                found = pd.DataFrame(list(parse_archive(gzip.decompress(content))), columns=names)
                yield found.astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInPandas(run, _RECORD)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its request, its response or revisit, and its metadata fields."""
    main = F.col("type").isin("response", "revisit")
    pick = lambda column, when: F.first(F.when(when, F.col(column)), ignorenulls=True)
    joined = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        pick("record_id", F.col("type") == "request").alias("request_id"),
        *[pick(c, main).alias(c) for c in ("type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload")],
        pick("fields", F.col("type") == "metadata").alias("metadata"))
    response = F.struct("type", "refers_to", "payload_digest", "payload_bytes", "payload").alias("response")
    return joined.select("capture_id", "target_uri", F.struct(F.col("request_id").alias("record_id")).alias("request"), response, "metadata")


def stored_payloads(found: DataFrame) -> DataFrame:
    """Per capture, the page that a revisit refers to and the length of the payload, looked up in the response it names.

    ``found`` has (capture_id, page_id, type, payload_digest, payload_bytes,
    refers_to).  Both stay null if that response is missing or has another digest.
    """
    key = ["refers_to", "payload_digest"]
    wanted = found.where("type = 'revisit'").select(*key).distinct()
    responses = found.where("type = 'response'").select(F.col("capture_id").alias("refers_to"), "payload_digest", F.col("page_id").alias("stored_id"), F.col("payload_bytes").alias("stored_bytes"))
    # One payload may have very many revisits: they are dealt into parts.
    dealt = responses.join(wanted, key).select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    rows = found.withColumn("part", F.pmod(F.xxhash64("capture_id"), F.lit(SPREAD)).cast("int"))
    return rows.join(dealt, [*key, "part"], "left").select(
        "page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", F.col("type").alias("record_type"), F.col("stored_id").alias("refers_to"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and say per page how its payload is stored."""
    pages = read_documents(spark, folder, "pages")
    path = new_job_dir(spark, "warc")
    write_archives(pages, path)
    # Reading has checked the payloads against their digests; the report only needs their headers.
    records = read_archives(spark, path).withColumn("payload", F.lit(None).cast("binary"))
    found = captures(records).select("capture_id", F.expr("try_cast(metadata['page-id'] AS bigint)").alias("page_id"), "response.type",
                                     "response.payload_digest", "response.payload_bytes", "response.refers_to")
    return stored_payloads(stored(found, spark, "captures"))
