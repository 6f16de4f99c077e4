"""Web archives: write pages as WARC files and assemble their records into captures.

Every page becomes three records: the request, the response (or a revisit, when
another capture holds the same payload) and metadata, tied together by
WARC-Concurrent-To. Reading joins them again into one nested row per capture.
Each record is a gzip member of its own, so tools can read it alone by its offset.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

LINE = "\r\n"
RECORD_END = "\r\n\r\n"
HEX_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RFC_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_SCHEMA = (
    "record_id string, type string, concurrent_to string, target_uri string, date string, "
    "page_id long, refers_to long, payload binary, payload_bytes long, payload_digest string"
)


def payload_digest(payload: Column) -> Column:
    """Base32 SHA-1: five hex digits make four base-32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX_BASE32, RFC_BASE32)


def _record(kind: Column | str, headers: list[Column], block: Column) -> Column:
    """One record without its closing blank lines."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = F.concat_ws(LINE, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), *headers)
    length = F.concat(F.lit(f"{LINE}Content-Length: "), F.octet_length(block).cast("string"), F.lit(RECORD_END))
    return F.concat(named, length, block)


def _header(name: str, value: Column) -> Column:
    """A header line, or NULL (left out) if there is no value; line ends can't break out of it."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]+", "%0A")
    return F.concat(F.lit(f"{name}: "), clean)


def _named_uuid(*parts: Column) -> Column:
    """A record id that depends on its parts alone."""
    digits = F.md5(F.concat_ws("/", *parts))
    blocks = [F.substring(digits, start, size) for start, size in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *blocks)


@F.pandas_udf(BinaryType())
def _members(request: pd.Series, response: pd.Series, metadata: pd.Series) -> pd.Series:
    """The three records as gzip members in a row, without the last byte.

    A member ends with its content's length, lowest byte first, so the last byte of a small record is 0.
    """
    rows = zip(request, response, metadata, strict=True)
    return pd.Series([b"".join(gzip.compress(record, 3, mtime=0) for record in row)[:-1] for row in rows], dtype=object)


def _held_payloads(captured: DataFrame, min_bytes: int) -> DataFrame:
    """Payloads that several captures share: digest, bytes, held_by (the largest page_id), its url, and if that id is unique."""
    per_page = (
        captured.where((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest", "bytes", "page_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("url").alias("url"))
    )
    return (
        per_page.groupBy("digest", "bytes")
        .agg(F.max(F.struct("page_id", "n", "url")).alias("last"), F.sum("n").alias("n"))
        .where("n > 1")
        .select(
            "digest",
            "bytes",
            F.col("last.page_id").alias("held_by"),
            F.col("last.url").alias("held_url"),
            (F.col("last.n") == 1).alias("held_once"),
        )
    )


def _name_archives(spark: SparkSession, path: str) -> None:
    """Give the files just written to `path` the ending that archive tools look for; a file left out is still read."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(folder):
        written = status.getPath()
        if written.getName().endswith(".txt"):
            name = written.getName().removesuffix(".txt") + ".warc.gz"
            files.rename(written, spark._jvm.org.apache.hadoop.fs.Path(folder, name))


def write_archive(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, captures_per_file: int = 2000) -> None:
    """Write (page_id, url, html) as `.warc.gz` files under `path`, a new folder.

    Among captures with equal payloads of at least `min_revisit_bytes`, the one
    with the largest page_id is stored as response and the others as revisits
    without payload, which name that response's record unless its page_id is
    repeated; shorter payloads are always stored. A NULL html is an empty payload,
    a NULL url is written as about:blank, and a capture without page_id is stored in full. Files hold a bounded number of captures so that
    one fits into a task.
    """
    captured = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": payload_digest(F.col("html")), "bytes": F.octet_length("html")})
    captured = captured.join(_held_payloads(captured, min_revisit_bytes), ["digest", "bytes"], "left")
    revisit = F.coalesce(F.col("page_id") < F.col("held_by"), F.lit(False))
    captured = captured.withColumns(
        {name: F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">")) for name in ("capture", "request", "metadata")}
    )
    # The id of a capture that others refer to can be worked out from what they know of it.
    held = F.when(F.col("held_once"), _named_uuid(F.lit(date), F.col("held_by"), F.col("digest")))
    captured = captured.withColumn("held", held).withColumn(
        "capture", F.when(F.col("page_id") == F.col("held_by"), F.coalesce("held", "capture")).otherwise(F.col("capture"))
    )
    common = [_header("WARC-Target-URI", F.col("url")), F.lit(f"WARC-Date: {date}")]
    tied = [_header("WARC-Concurrent-To", F.col("capture")), *common]
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("bytes").cast("string"),
        F.lit(RECORD_END),
    )
    response = _record(
        F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        [
            _header("WARC-Record-ID", F.col("capture")),
            *common,
            F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
            F.when(revisit, _header("WARC-Refers-To", F.col("held"))),
            F.when(revisit, _header("WARC-Refers-To-Target-URI", F.col("held_url"))),
            F.when(revisit, F.lit(f"WARC-Refers-To-Date: {date}")),
            F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            F.lit("Content-Type: application/http;msgtype=response"),
        ],
        F.when(revisit, http).otherwise(F.concat(http, F.col("html"))),
    )
    host = F.coalesce(F.parse_url(F.regexp_replace("url", r"[\s<>\"{}|\\^`\[\]]", ""), F.lit("HOST")), F.lit(""))
    request = _record(
        "request",
        [_header("WARC-Record-ID", F.col("request")), *tied, F.lit("Content-Type: application/http;msgtype=request")],
        F.concat(F.lit(f"GET / HTTP/1.1{LINE}Host: "), host, F.lit(RECORD_END)),
    )
    metadata = _record(
        "metadata",
        [_header("WARC-Record-ID", F.col("metadata")), *tied, F.lit("Content-Type: application/warc-fields")],
        F.concat_ws(
            LINE,
            _header("page-id", F.col("page_id")),
            F.when(revisit, _header("refers-to-page-id", F.col("held_by"))),
            F.lit(""),
        ),
    )
    # Spark's text writer ends each row with the separator, which is the byte that the last member lacks.
    records = _members(*[F.concat(record, F.lit(RECORD_END)).cast("binary") for record in (request, response, metadata)])
    captured.select(records.cast("string").alias("value")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", captures_per_file
    ).text(path)
    _name_archives(captured.sparkSession, path)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one archive file, by their declared lengths."""
    stream = io.BytesIO(data)
    if data[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:60]!r}")
        headers = _fields(iter(stream.readline, b""))
        block = stream.read(int(headers["content-length"]))
        kind = headers["warc-type"]
        record = {
            "record_id": headers["warc-record-id"],
            "type": kind,
            "concurrent_to": headers.get("warc-concurrent-to"),
            "target_uri": headers.get("warc-target-uri"),
            "date": headers.get("warc-date"),
        }
        if kind in ("response", "revisit"):
            head, _, payload = block.partition(b"\r\n\r\n")
            if kind == "response":
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                record |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}
            else:
                http = _fields(iter(head.split(b"\r\n")[1:]))
                record |= {"payload_bytes": int(http["content-length"])}
                record |= {"payload_digest": headers["warc-payload-digest"].removeprefix("sha1:")}
        elif kind == "metadata":
            fields = _fields(iter(block.split(b"\r\n")))
            for name, field in (("page_id", "page-id"), ("refers_to", "refers-to-page-id")):
                record[name] = int(fields[field]) if field in fields else None
        yield record


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header lines up to a blank one, names in lower case."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record of the archive files under `path`."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for record in parse_records(content):
                    rows.append(record)
                    if len(rows) == 3000:
                        yield _frame(rows, names)
                        rows = []
                if rows:
                    yield _frame(rows, names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD_SCHEMA)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    for name in ("page_id", "refers_to", "payload_bytes"):
        frame[name] = frame[name].astype("Int64")
    return frame


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, from the records tied to it by WARC-Concurrent-To.

    A response or revisit names the capture; its request and metadata point to
    it. All meet by that id in one shuffle. A missing request or metadata
    record leaves NULL fields; records whose capture is not in the archive are
    left out.
    """
    capture = F.col("type").isin("response", "revisit")

    def of(kind: Column, name: str) -> Column:
        return F.first(F.when(kind, F.col(name)), ignorenulls=True)

    request, metadata = F.col("type") == "request", F.col("type") == "metadata"
    shared = ["type", "target_uri", "date", "payload", "payload_bytes", "payload_digest"]
    joined = records.groupBy(F.when(capture, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("capture_id")).agg(
        *[of(capture, name).alias(name) for name in shared],
        of(request, "record_id").alias("request_id"),
        of(metadata, "record_id").alias("metadata_id"),
        of(metadata, "page_id").alias("page_id"),
        of(metadata, "refers_to").alias("refers_to"),
    )
    return joined.where(F.col("type").isNotNull()).select(
        "capture_id",
        F.struct(*shared).alias("response"),
        F.struct(F.col("request_id").alias("record_id")).alias("request"),
        F.struct(F.col("metadata_id").alias("record_id"), "page_id", "refers_to").alias("metadata"),
    )
