"""WARC records (ISO 28500) and a content-addressed archive that deduplicates their payloads.

A ``record`` is a binary value holding the complete record. The archive stores headers and trailers verbatim
in one table and payloads in another, keyed by SHA-256. Joining the two reconstructs the records.
"""

import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from tailback.functions.columns import ColumnOrName, as_column, with_column_once
from tailback.llm.tasks import map_partitions, materialize, write_table
from tailback.operators.groups import lookup_join

# Custom header fields that link records to the pages table.
PAGE_ID_FIELD = "WARC-Page-ID"
ORIGINAL_PAGE_ID_FIELD = "WARC-Refers-To-Page-ID"

# Identifiers and delimiters defined by the WARC standard.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"content-length:[ \t]*(\d+)", re.IGNORECASE)

_RECORD_BATCH_BYTES = 8 << 20


def build_page_records(
    pages: DataFrame,
    fetched_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Build a ``record`` for each row of ``pages``, with its UTF-8 HTML as the payload (empty if null).

    Among pages with identical payloads of at least ``min_revisit_bytes``, the lowest ``page_id`` becomes a
    response record and the rest become revisits. Duplicates of that row and rows without an id are also responses.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(
        col("page_id").cast("long"),
        _escape_target_uri("url").alias("uri"),
        payload.alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    originals = (
        df.filter(col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes))
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "uri")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .filter(col("last_id") > col("original.page_id"))
    )
    df = lookup_join(df, materialize(originals, "revisited"), ["digest"], "left")

    date = lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    is_revisit = coalesce(col("page_id") > col("original.page_id"), lit(False))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_header = _head(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    revisit_fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(
            "original.page_id", "original.uri", "digest", date
        ),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": date,
        ORIGINAL_PAGE_ID_FIELD: col("original.page_id"),
    }
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "uri", "digest", date),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    return df.select(
        concat(
            _head(_VERSION, fields), http_header, body, lit(_BLANK_LINE.encode())
        ).alias("record")
    )


def get_header_field(record: ColumnOrName, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = make_valid_utf8(_before_blank_line(as_column(record)))
    return nullif(
        regexp_extract(header, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1), lit("")
    )


@dataclass(frozen=True)
class ContentArchive:
    """An archive directory containing the ``headers`` and ``payloads`` tables."""

    spark: SparkSession
    path: str

    def write(self, records: DataFrame) -> None:
        """Write the records to a new archive. Fails if a payload's SHA-256 differs from the digest in its header.

        Null, duplicate and malformed records are preserved as is.
        """
        parts = _split_records(records)
        expected = col("stated_digest")
        actual = col("stored_digest")
        mismatch_error = raise_error(
            concat(lit("A payload does not match its stated digest "), expected)
        )
        verified_digest = (
            when(expected != actual, mismatch_error).otherwise(actual).alias("digest")
        )
        payloads = (
            parts.filter(~col("is_revisit"))
            .select(verified_digest, "payload")
            .dropDuplicates(["digest"])
        )
        write_table(payloads, f"{self.path}/payloads")
        # Write the headers last, so their presence marks the archive as complete.
        headers = parts.select(
            "head", coalesce(actual, expected).alias("digest"), "is_revisit", "tail"
        )
        write_table(headers, f"{self.path}/headers")

    def read(self) -> DataFrame:
        """Return each ``record`` byte for byte, with its full ``payload`` and the payload's SHA-256 ``digest``.

        Revisit records resolve to the referenced payload, or null if it is not in the archive. Fails if any
        other record's payload is missing or corrupt.
        """
        headers = self._table(
            "headers", "head binary, digest string, is_revisit boolean, tail binary"
        )
        df = lookup_join(
            headers,
            self._table("payloads", "digest string, payload binary"),
            ["digest"],
            "left",
        )
        is_revisit = col("is_revisit")
        payload = col("payload")
        is_valid = sha2(payload, 256).eqNullSafe(col("digest")) | (
            is_revisit & payload.isNull()
        )
        integrity_error = raise_error(
            concat(lit("The archive has lost or changed the payload "), "digest")
        )
        df = df.withColumn(
            "payload", when(is_valid, payload).otherwise(integrity_error)
        )
        record = concat("head", when(is_revisit, lit(b"")).otherwise(payload), "tail")
        return df.select(record.alias("record"), "payload", "digest")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write one WARC file per partition to a new directory, skipping null records."""
    # The text writer preserves raw bytes, and its line separator restores the blank line that terminates a record.
    unterminated = substring("record", 1, length("record") - len(_BLANK_LINE)).cast(
        "string"
    )
    records.filter(col("record").isNotNull()).select(unterminated).write.text(
        path, compression, _BLANK_LINE
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Each task loads one file at a time and fails if it is corrupt."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_partitions(files, _read_record_batches, "record binary")


def _split_records(records: DataFrame) -> DataFrame:
    """Split each record into ``head`` (WARC and HTTP headers), ``payload`` and ``tail``, and add both digests."""
    record, header, start, end = map(col, ("record", "header", "start", "end"))
    df = with_column_once(
        records.select(record.alias("source")), "record", col("source")
    )
    df = with_column_once(df, "header", _before_blank_line(record))
    block_start = least(octet_length(header) + len(_BLANK_LINE), length(record))
    block_length = greatest(
        get_header_field(header, "Content-Length").try_cast("int"), lit(0)
    )
    expected = regexp_extract(
        lower(get_header_field(header, "WARC-Payload-Digest")),
        "^sha-?256:([0-9a-f]{64})$",
        1,
    )
    df = df.select(
        record,
        block_start.alias("start"),
        (block_start + least(block_length, length(record) - block_start)).alias("end"),
        lower(get_header_field(header, "Content-Type"))
        .startswith("application/http")
        .alias("is_http"),
        lower(get_header_field(header, "WARC-Type"))
        .eqNullSafe("revisit")
        .alias("is_revisit"),
        nullif(expected, lit("")).alias("stated_digest"),
    )
    http_header_length = octet_length(
        _before_blank_line(_slice_bytes(record, start, end))
    ) + len(_BLANK_LINE)
    payload_start = when(
        col("is_http"), least(start + http_header_length, end)
    ).otherwise(start)
    df = df.withColumn("start", when(col("is_revisit"), end).otherwise(payload_start))
    return df.select(
        _slice_bytes(record, lit(0), start).alias("head"),
        _slice_bytes(record, start, end).alias("payload"),
        _slice_bytes(record, end, length(record)).alias("tail"),
        "is_revisit",
        "stated_digest",
    ).withColumn("stored_digest", when(~col("is_revisit"), sha2("payload", 256)))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _before_blank_line(data: Column) -> Column:
    # Safe for any binary payload: the cast does not decode and the search is bytewise.
    return substring_index(data.cast("string"), _BLANK_LINE, 1)


def _head(first_line: str, fields: dict[str, Column]) -> Column:
    """Build a header block from ``first_line``, the non-null fields and a terminating blank line."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END)).cast("binary")


def _escape_target_uri(url: str) -> Column:
    """Percent-encode line breaks in the URL to prevent header injection."""
    escaped = replace(replace(url, lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    return coalesce(escaped, lit("about:blank"))


def _record_id(*parts: ColumnOrName) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same record."""
    digest = md5(concat_ws(" ", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(*batch.columns):
            for record in _parse_records(path.as_py(), content.as_py()):
                records.append(record)
                buffered_bytes += len(record)
                if buffered_bytes >= _RECORD_BATCH_BYTES:
                    yield pa.table({"record": records})
                    records, buffered_bytes = [], 0
    yield pa.table({"record": pa.array(records, pa.binary())})


def _parse_records(path: str, content: bytes) -> Iterator[bytes]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while line := stream.readline():
        header = [line]
        while line.strip():
            header.append(line := stream.readline())
        lengths = [
            int(match[1]) + len(_BLANK_LINE)
            for match in map(_CONTENT_LENGTH.match, header)
            if match
        ]
        body = (
            stream.read(lengths[0])
            if lengths and header[0].startswith(b"WARC/")
            else b""
        )
        if not body.endswith(_BLANK_LINE.encode()) or len(body) != lengths[0]:
            raise ValueError(
                f"{path} has a broken WARC record before byte {stream.tell()}"
            )
        yield b"".join([*header, body])
