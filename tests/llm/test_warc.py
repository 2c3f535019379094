"""Tests that WARC records round-trip byte for byte. The pages and corrupt records are synthetic."""

import hashlib
import shutil

import pytest

from tailback.llm import queries
from tailback.llm.warc import (
    ORIGINAL_PAGE_ID_FIELD,
    PAGE_ID_FIELD,
    ContentArchive,
    get_header_field,
    build_page_records,
    read_warc_files,
    write_warc_files,
)
from tests.awkward_data import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import assert_matches_sql, with_clashing_columns

COMMON, SMALL = "é" * 50, "x" * 99
EMBEDDED_WARC_HEADERS = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 1\r\n\r\n🚧" * 20_000
)
PAGES = [
    *(
        (page_id, f"https://a.example/{page_id}", COMMON)
        for page_id in range(40, 10, -1)
    ),
    (11, "https://a.example/11", COMMON),
    (None, None, COMMON),
    (1, "https://a.example/\r\nWARC-Page-ID: 666\r\n\r\n", SMALL),
    (2, "https://ñ.example/", SMALL),
    (3, "", None),
    (4, None, ""),
    (5, "https://a.example/long", EMBEDDED_WARC_HEADERS),
]


@pytest.fixture(scope="module")
def records(spark):
    return build_page_records(
        with_clashing_columns(
            make_df(spark, "page_id long, url string, html string", PAGES)
        )
    )


def build_external_record(block, *fields):
    return b"\r\n".join(
        [
            b"WARC/1.0",
            *fields,
            b"content-length:  %d" % len(block),
            b"",
            block,
            b"",
            b"",
        ]
    )


def test_duplicates_become_revisit_records_and_payloads_are_stored_once(
    spark, records, tmp_path
):
    archive = ContentArchive(spark, str(tmp_path))
    archive.write(records)
    fields = [
        get_header_field("record", name)
        for name in (PAGE_ID_FIELD, "WARC-Type", ORIGINAL_PAGE_ID_FIELD)
    ]
    expected = []
    for page_id, _, page in PAGES:
        payload = (page or "").encode()
        header_values = ("revisit", "11") if (page_id or 0) > 11 else ("response", None)
        expected.append(
            (
                page_id and str(page_id),
                *header_values,
                payload,
                hashlib.sha256(payload).hexdigest(),
            )
        )
    assert_same_rows(archive.read().select(*fields, "payload", "digest"), expected)
    assert spark.read.parquet(str(tmp_path / "payloads")).count() == 4
    id_pairs = collect_rows(
        records.select(
            *(
                get_header_field("record", f"WARC-{name}")
                for name in ("Record-ID", "Refers-To")
            )
        )
    )
    assert (
        len(
            {refers_to for _, refers_to in id_pairs}
            & {record_id for record_id, refers_to in id_pairs if not refers_to}
        )
        == 1
    )


def test_arbitrary_records_round_trip_through_archive(spark, records, tmp_path):
    binary_payload = bytes(range(256)) + b"\xf0\r\n\r\n\xc3"
    external_records = [
        build_external_record(
            binary_payload,
            b"WARC-Type: resource",
            b"X-Odd:\t\xff\xe2",
            b"WARC-Payload-Digest: sha1:UNCHECKED",
        ),
        build_external_record(
            b"HTTP/1.0 200 \xf0\r\n\r\n" + binary_payload,
            b"Content-Type: Application/HTTP",
        ),
        build_external_record(
            b"GET / without an end", b"Content-Type: application/http"
        ),
        build_external_record(
            b"", b"WARC-Type: revisit", b"WARC-Payload-Digest: sha256:" + b"0" * 64
        ),
        b"WARC/1.1\r\nContent-Length: 2147483647\r\n\r\ncut off",
        b"no record at all",
        b"",
        None,
    ]
    all_records = records.union(
        make_df(spark, "record binary", [(record,) for record in external_records * 2])
    )
    archive = ContentArchive(spark, str(tmp_path))
    archive.write(all_records)
    assert_same_rows(archive.read().select("record"), all_records)
    assert (
        collect_rows(
            spark.read.parquet(str(tmp_path / "payloads")).select("payload")
        ).count((binary_payload,))
        == 1
    )


def test_digests_are_verified_on_write_and_read(spark, records, tmp_path):
    bad_digest_record = build_external_record(
        b"payload", b"WARC-Payload-Digest: sha256:" + b"0" * 64
    )
    with pytest.raises(Exception, match="does not match"):
        ContentArchive(spark, str(tmp_path / "lying")).write(
            make_df(spark, "record binary", [(bad_digest_record,)])
        )

    ContentArchive(spark, str(tmp_path / "sound")).write(records)
    shutil.copytree(tmp_path / "sound/headers", tmp_path / "damaged/headers")
    payloads = spark.read.parquet(str(tmp_path / "sound/payloads"))
    payloads.selectExpr("digest", "substring(payload, 2) AS payload").write.parquet(
        str(tmp_path / "damaged/payloads")
    )
    with pytest.raises(Exception, match="lost or changed"):
        ContentArchive(spark, str(tmp_path / "damaged")).read().collect()


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_records_round_trip_through_warc_files(spark, records, tmp_path, compression):
    all_records = records.union(
        make_df(spark, "record binary", [(build_external_record(bytes(range(256))),)])
    )
    write_warc_files(all_records, str(tmp_path / "files"), compression)
    assert_same_rows(read_warc_files(spark, str(tmp_path / "files")), all_records)


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_external_record(b"whole") + build_external_record(b"cut off")[:-6]
    )
    with pytest.raises(Exception, match="broken WARC record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_reads_empty_archive(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.write(
        build_page_records(make_df(spark, "page_id long, url string, html string", []))
    )
    assert archive.read().collect() == []


def test_sample_pages_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, data_dir), queries.ARCHIVED_PAGES_SQL, data_dir
    )
