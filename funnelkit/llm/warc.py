"""Web archives: write captures as WARC records, read archives back, assemble transactions.

A capture is a request, a response (or a revisit of an equal payload) and a metadata
record. The latter two name the record they belong to in ``WARC-Concurrent-To``;
assembly joins them through it and gives one nested row per capture.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1\r\n"
#: What the version lines of all readable archives begin with, and how they may go on.
ANY_VERSION, MINOR_VERSIONS = "WARC/1.", (b"0\r\n", b"1\r\n")
#: Payloads shorter than this are always stored; a revisit record would save nothing.
SMALLEST_REVISITED = 100
BETWEEN_RECORDS = "\r\n\r\n"
DATE = "1970-01-01T00:00:00Z"


def _record(kind: str | Column, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its closing line breaks; headers whose value is NULL are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = [("WARC-Type", kind), ("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))), ("WARC-Date", F.lit(DATE)), *headers]
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in named]
    return F.concat(F.lit(VERSION), *lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(BETWEEN_RECORDS), block)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> None:
    """Write three records for every page into gzipped archives under ``folder``.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is
    stored and the others revisit it. A NULL body is an empty payload. White space and
    control characters in a URL are written as ``%20``; a page without a URL gets its record id instead.
    Ids must be unique and not NULL.
    """
    body = F.coalesce(F.col(body_col), F.lit(""))
    told = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\x00-\x20\x7f]", "%20").alias("url"), body.alias("body"), F.octet_length(body).alias("size"), F.sha2(body, 256).alias("digest"))
    stored = told.where(F.col("size") >= SMALLEST_REVISITED).groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only the ids and digests of repeated payloads meet in a shuffle, not the payloads.
    again = told.select("id", "digest").join(stored, "digest").where("id <> first").select("id", "first")
    rows = told.join(again, "id", "left")

    name = lambda part, column="id": F.concat(F.lit("urn:capture:"), F.col(column).cast("string"), F.lit(f":{part}"))
    link = lambda record: F.concat(F.lit("<"), record, F.lit(">"))
    target = ("WARC-Target-URI", F.coalesce(F.when(F.col("url") != "", F.col("url")), name("response")))
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(BETWEEN_RECORDS))
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        name("response"),
        [
            target,
            ("Content-Type", F.lit("application/http;msgtype=response")),
            ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(revisit, link(name("response", "first")))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ],
        F.concat(http, F.when(revisit, "").otherwise(F.col("body"))),
    )
    together = ("WARC-Concurrent-To", link(name("response")))
    request = _record("request", name("request"), [target, ("Content-Type", F.lit("application/http;msgtype=request")), together], F.lit("GET / HTTP/1.1\r\n\r\n"))
    metadata = _record("metadata", name("metadata"), [target, ("Content-Type", F.lit("application/warc-fields")), together], F.concat(F.lit("captureId: "), F.col("id").cast("string"), F.lit("\r\n")))
    rows.select(F.explode(F.array(request, response, metadata)).alias("value")).write.option("lineSep", BETWEEN_RECORDS).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of gzipped archives: ``record_id``, ``record_type``, ``concurrent_to``, ``refers_to``, ``target_uri``, ``payload_digest``, ``block``.

    The text between two version lines is a record, unless a payload holds such a line
    itself: then the record's length says how much of what follows still belongs to it.
    Versions 1.0 and 1.1 are read; a record of another version fails the job.
    """
    schema = "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, block binary"
    headers = [b"warc-record-id", b"warc-type", b"warc-concurrent-to", b"warc-refers-to", b"warc-target-uri", b"warc-payload-digest"]
    names = [c.split()[0] for c in schema.split(", ")]

    def parsed(head: bytes, block: bytes) -> list[object]:
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))}
        values = [fields.get(name) for name in headers]
        return [v if v is None else v.decode(errors="replace").removeprefix("<").removesuffix(">") for v in values] + [block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, parts, missing = b"", [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                rows = []
                for text in batch.column(0).slice(start, 64).to_pylist():
                    if missing > 0:
                        text = ANY_VERSION.encode() + text  # the version line was part of a payload
                    elif not text:
                        continue  # before the first record of a file
                    elif not text.startswith(MINOR_VERSIONS):
                        raise ValueError(f"no WARC/1.0 or WARC/1.1 record: {text[:40]!r}")
                    else:
                        head, _, text = text[3:].partition(b"\r\n\r\n")
                        length = next(int(line.partition(b":")[2]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:"))
                        parts, missing = [], length
                    parts.append(text)
                    missing -= len(text)
                    if missing <= 0:
                        block = b"".join(parts)
                        rows.append(parsed(head, block[: len(block) + missing] if missing else block))
                        missing = 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "block" else pa.string()) for n, c in zip(names, zip(*rows))], names=names)

    lines = spark.read.option("lineSep", ANY_VERSION).text(folder)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(run, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture`` (its response or revisit), ``request``, ``metadata``.

    Requests and metadata find their capture by ``concurrent_to``. A capture without one
    of them has NULL there; of several, the one with the smallest record id is taken.
    Records that name an absent capture are left out.
    """
    nested = F.struct("record_id", "target_uri", F.col("block").alias("block"))
    beside = records.where("concurrent_to IS NOT NULL AND record_type IN ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("_of"))
    beside = beside.agg(*(F.min(F.when(F.col("record_type") == kind, nested)).alias(kind) for kind in ("request", "metadata")))
    captures = records.where("record_type IN ('response', 'revisit')").select(F.struct(*(c for c in records.columns if c != "concurrent_to")).alias("capture"))
    # Building the hash table from the small side spares sorting the payloads.
    return captures.join(beside.hint("shuffle_hash"), F.col("capture.record_id") == F.col("_of"), "left").drop("_of")


def measure_payloads(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` and ``payload_digest`` in place of the blocks of captures.

    Stored payloads are measured and hashed anew; a revisit's are those its headers state.
    Assembling measured records moves no payload between tasks.
    """
    text = lambda value: F.decode(value, "ISO-8859-1")
    stored = F.col("record_type") == "response"
    # Most headers are short; only where they are not is the whole block searched.
    begin = text(F.substring("block", 1, 4096))
    head = F.substring_index(F.when(begin.contains(BETWEEN_RECORDS), begin).otherwise(text(F.col("block"))), BETWEEN_RECORDS, 1)
    body = F.substring(F.col("block"), F.length(head) + 5, F.octet_length("block"))
    said = F.regexp_extract(head, r"(?i)\r\nContent-Length: *(\d+)", 1).try_cast("long")
    measures = {
        "payload_bytes": F.when(stored, F.octet_length(body).cast("long")).when(F.col("record_type") == "revisit", said),
        "payload_digest": F.when(stored, F.sha2(body, 256)).otherwise(F.substring_index("payload_digest", ":", -1)),
        "block": F.when(~F.col("record_type").isin("response", "revisit"), F.col("block")),
    }
    return records.withColumns(measures)


def describe_captures(captures: DataFrame) -> DataFrame:
    """``capture_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` (a capture id) of measured captures."""
    return captures.select(
        F.regexp_extract(F.decode("metadata.block", "UTF-8"), r"captureId: (-?\d+)", 1).cast("long").alias("capture_id"),
        "capture.payload_bytes",
        "capture.payload_digest",
        "capture.record_type",
        F.regexp_extract("capture.refers_to", r"^urn:capture:(-?\d+):", 1).cast("long").alias("refers_to"),
    )
