"""Web captures as WARC archives, and back as one nested row per capture.

Every page is written as a request, a response (or revisit) and a metadata
record; request and metadata name the response they are concurrent to.  Pages
with equal payloads are stored once: the one with the largest key holds the
payload, the others revisit it.

Reading parses the records file by file and joins the records of a capture
through their concurrent-to identifiers.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdure.llm.tables import corpus_table
from verdure.session import scratch_path

_END = "\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("concurrent_to", T.StringType()),
    T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()),
    T.StructField("payload_digest", T.StringType()),
    T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("fields", T.StringType()),
])


def sha1_base32(payload: Column) -> Column:
    """Upper-case base-32 SHA-1, five hexadecimal digits (20 bits) at a time."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _headers(*pairs: tuple[str, Column | str]) -> Column:
    """Header lines; those whose value is null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value.cast("string"), F.lit(_END)) for name, value in pairs]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def _record(kind: Column | str, record_id: Column, block: Column, *pairs: tuple[str, Column | str]) -> Column:
    head = _headers(("WARC-Type", kind), ("WARC-Record-ID", record_id), *pairs, ("Content-Length", F.octet_length(block)))
    return F.concat(F.lit("WARC/1.1" + _END), head, F.lit(_END), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", captured_at: str = "2026-01-01T00:00:00Z") -> None:
    """Write a capture for every row to gzip-compressed archives in the new
    folder ``path``.

    A null payload counts as empty and a null address is left out.  Rows with
    one key are captures of their own, numbered by payload; null keys are kept.
    Other columns are not read.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("_key"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("_url"), payload.alias("_payload"))
    # A name that is never null lets joins and windows share one shuffle.
    rows = rows.withColumns({"_digest": sha1_base32(F.col("_payload")), "_name": F.coalesce(F.col("_key").cast("string"), F.lit("-"))})

    # Which page holds each payload is settled on keys and digests alone.
    keys = rows.select("_key", "_name", "_digest").distinct()
    holders = keys.groupBy("_digest").agg(F.max("_key").alias("_holder"))
    holders = keys.join(holders, "_digest").select("_name", "_digest", "_holder")
    rows = rows.join(holders, ["_name", "_digest"])
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy("_name", "_digest").orderBy("_url")))
    holds = F.col("_key").eqNullSafe(F.col("_holder")) & (F.col("_copy") == 1)

    def record_id(kind: str, page: str, copy: Column) -> Column:
        code = F.md5(F.concat_ws("|", F.lit(kind), F.coalesce(F.col(page).cast("string"), F.lit("-")), "_digest", copy.cast("string")))
        return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))

    capture, date = record_id("response", "_key", F.col("_copy")), ("WARC-Date", captured_at)
    uri = ("WARC-Target-URI", F.when(F.col("_url") != "", F.col("_url")))
    http = F.concat(F.lit("HTTP/1.1 200 OK" + _END), _headers(("Content-Type", "text/html; charset=UTF-8"), ("Content-Length", F.octet_length("_payload"))), F.lit(_END))
    request = _record(
        "request", record_id("request", "_key", F.col("_copy")), F.concat(F.lit("GET "), F.col("_url"), F.lit(" HTTP/1.1" + _END + _END)),
        date, uri, ("WARC-Concurrent-To", capture), ("Content-Type", "application/http;msgtype=request"),
    )
    response = _record(
        F.when(holds, "response").otherwise("revisit"), capture, F.when(holds, F.concat(http, F.col("_payload"))).otherwise(http),
        date, uri, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("_digest"))), ("Content-Type", "application/http;msgtype=response"),
        ("WARC-Profile", F.when(~holds, _REVISIT)), ("WARC-Refers-To", F.when(~holds, record_id("response", "_holder", F.lit(1)))),
    )
    fields = _headers(("page", F.col("_key")), ("payload-length", F.octet_length("_payload")), ("payload-page", F.col("_holder")))
    metadata = _record(
        "metadata", record_id("metadata", "_key", F.col("_copy")), fields,
        date, uri, ("WARC-Concurrent-To", capture), ("Content-Type", "application/warc-fields"),
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.options(lineSep=_END + _END, compression="gzip", maxRecordsPerFile=30_000).text(path)


def parse(archive: bytes) -> Iterator[dict]:
    """The records of one gzip-compressed archive, one at a time."""
    with gzip.open(io.BytesIO(archive)) as data:
        while line := data.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = {}
            while line := data.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(": ")
                head[name.lower()] = value
            block = data.read(int(head["content-length"]))
            record = {"record_id": head.get("warc-record-id"), "type": head.get("warc-type"), "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"), "target_uri": head.get("warc-target-uri")}
            if record["type"] == "response":
                payload = block.partition(b"\r\n\r\n")[2]
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
            elif record["type"] == "revisit":
                record["payload_digest"] = head.get("warc-payload-digest", "").removeprefix("sha1:")
            else:
                record["fields"] = block.decode("utf-8", "replace")
            yield record


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``path``; digests of responses are
    those of the payload found.  Without ``payloads`` these stay out of Spark."""
    schema = pa.schema([(f.name, {"long": pa.int64(), "binary": pa.binary()}.get(f.dataType.typeName(), pa.string())) for f in RECORDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for record in parse(archive.as_py()):
                    held += record.get("payload_bytes") or 0
                    if not payloads:
                        record.pop("payload", None)
                    rows.append(record)
                    if len(rows) == 5000 or held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, from the records concurrent to it.

    A record that is there twice counts once; a capture that lacks a record has
    null in its place.  ``metadata`` maps field names to values.
    """
    own = F.struct(*[c for c in records.columns if c not in ("concurrent_to", "fields")])
    asked = F.struct("record_id", "target_uri", "fields")
    found = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.max(F.when(F.col("type") == "request", asked)).alias("request"),
        F.max(F.when(F.col("type").isin("response", "revisit"), own)).alias("response"),
        F.max(F.when(F.col("type") == "metadata", F.col("fields"))).alias("metadata"),
    )
    return found.withColumn("metadata", F.str_to_map(F.rtrim(F.regexp_replace("metadata", "\r\n$", "")), F.lit("\r\n"), F.lit(": ")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives, read them back and state for each page its
    payload's length and digest, and which page holds the payload."""
    path = scratch_path(spark, "archives")
    write_archives(corpus_table(spark, root, "pages"), path)
    found = captures(read_records(spark, path, payloads=False))
    revisit = F.col("response.type") == "revisit"
    return found.select(
        F.col("metadata")["page"].cast("long").alias("page_id"),
        F.coalesce("response.payload_bytes", F.col("metadata")["payload-length"].cast("long")).alias("payload_bytes"),
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        F.when(revisit, F.col("metadata")["payload-page"].cast("long")).alias("refers_to"),
    )
