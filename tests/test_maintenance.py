"""Tests that maintenance jobs are idempotent."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tailback.filesystem import Location
from tailback.maintenance import archives, stores
from tailback.maintenance.curation import CuratedJams
from tailback.maintenance.documents import DocumentIndices
from tailback.maintenance.quarantine import MessageRouter
from tailback.maintenance.retention import TieredArchive
from tailback.messages import union_observations
from tailback.plans.stores import (
    ARCHIVE_RETENTION_SQL,
    DOCUMENTS_UPSERT_SQL,
    LATE_COUNT_CHANGES_SQL,
    STATS_BACKFILL_SQL,
    stats_index_repair,
    stores_reindex,
)
from tailback.schemas import JAMS, KINDS
from tailback.sinks.indices import FileIndices
from tailback.sinks.tables import AppendTable
from tailback.sources.tables import read_archive, read_table
from tests.awkward_data import NAN, at, make_df, write_tables
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows


def failing(*_):
    raise OSError("power cut")


def test_catch_up_is_idempotent(spark, awkward_dir, tmp_path):
    tables = [AppendTable(spark, tmp_path / kind.name, kind.schema) for kind in KINDS]
    for kind, table in zip(KINDS, tables):
        table.append(read_archive(spark, awkward_dir, kind), "copy")
    messages = read_table(spark, awkward_dir, "topic_messages")

    def run_catch_up():
        return tuple(
            archives.catch_up(*tables, messages)
            .agg(F.sum("added"), F.sum("rows_after"))
            .first()
        )

    rows_added, rows_after = run_catch_up()
    assert rows_added > 0
    assert run_catch_up() == (0, rows_after)


def test_backfill_rerun_overwrites_counts(spark, awkward_dir, tmp_path):
    tables = [
        stores.open_statistics_table(spark, str(tmp_path), kind) for kind in KINDS
    ]
    for kind, table in zip(KINDS, tables):
        archive = read_archive(spark, awkward_dir, kind)
        archives.backfill_statistics(table, archive.filter("streetname = 'Sur'"), kind)
        archives.backfill_statistics(table, archive, kind)
    assert_matches_sql(
        stores.union_statistics(*tables), STATS_BACKFILL_SQL, awkward_dir
    )


def test_document_upserts_are_independent_of_batching_and_replays(
    spark, awkward_dir, tmp_path
):
    requests = read_table(spark, awkward_dir, "index_requests")
    mirror = FileIndices(str(tmp_path / "mirror"))
    indices = DocumentIndices(spark, str(tmp_path), mirror)
    for batch_id in (2, 0, 2, 1):
        indices.apply(
            requests.filter(col("request_id") % 3 == batch_id), f"part-{batch_id}"
        )
    assert_matches_sql(
        indices.read().drop("from_store"), DOCUMENTS_UPSERT_SQL, awkward_dir
    )
    assert_same_rows(
        *(
            table.read().select("index_name", "body")
            for table in (mirror.documents(spark), indices)
        )
    )
    assert (
        indices.rejected.read().count()
        + indices.read().agg(F.sum("version")).first()[0]
        == requests.count()
    )
    assert {row.index_name for row in indices.read("jams").collect()} == {"jams"}


def test_each_message_is_routed_to_exactly_one_output(spark, awkward_dir, tmp_path):
    messages = read_table(spark, awkward_dir, "topic_messages")
    router = MessageRouter(spark, str(tmp_path))
    router.sort(messages, "log")
    row_counts = [
        router.quarantined().count(),
        *(router.valid(kind).count() for kind in KINDS),
    ]
    assert all(row_counts) and sum(row_counts) == messages.count()
    assert router.quarantined().drop("reason").exceptAll(messages).isEmpty()


def test_index_requests_overwrite_documents_built_from_stored_rows(spark, tmp_path):
    latest_body = '{"streetName": "Norte", "timestamp": "2025-03-10T12:05:00Z"}'
    # The last body is intentionally malformed.
    requests = [
        ("a", latest_body, 9),
        ("a", "{}", 1),
        (None, "{}", 2),
        ("b", '{}],"x":[1', 3),
    ]
    tables = {
        "jam_store": [
            {"idjam": "a"},
            {
                "idjam": "b",
                "streetname": "Sur",
                "speedkmh": NAN,
                "timestamp": at(0, 1999),
            },
        ],
        "alert_store": [{"idalert": "a"}],
        "index_requests": [
            {
                "request_id": request_id,
                "index_name": "jams",
                "doc_id": doc_id,
                "body": body,
                "sent_at": at(minute),
            }
            for request_id, (doc_id, body, minute) in enumerate(requests)
        ],
    }
    stored_doc = {
        "idJam": "b",
        "streetName": "Sur",
        "timestamp": "2025-03-10T12:00:00.001Z",
    }
    expected = [
        ("jams", "a", True, 0, latest_body, "Norte", at(5)),
        (
            "jams",
            "b",
            True,
            None,
            json.dumps(stored_doc, separators=",:"),
            "Sur",
            at(0, 1000),
        ),
        ("alerts", "a", True, None, '{"idAlert":"a"}', None, None),
        ("jams", None, False, 2, "{}", None, None),
    ]
    input_dir = write_tables(tmp_path / "data", tables)
    target = FileIndices(str(tmp_path / "target"))
    for _ in range(2):
        assert_same_rows(
            stores_reindex(spark, input_dir, str(tmp_path / "job"), target), expected
        )
    assert {(*row[:2], row[4]) for row in expected[:3]} < set(
        collect_rows(target.documents(spark).read())
    )


def test_index_repair_writes_only_changes_and_propagates_sink_errors(
    spark, awkward_dir, tmp_path, monkeypatch
):
    changes = stats_index_repair(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_matches_sql(changes.drop("doc_id"), LATE_COUNT_CHANGES_SQL, awkward_dir)
    assert (
        len(set(collect_rows(changes.select(["topic", "doc_id"])))) == len(changes) > 0
    )
    monkeypatch.setattr(FileIndices, "write", failing)
    assert stats_index_repair(spark, awkward_dir, str(tmp_path)).isEmpty()
    with pytest.raises(OSError, match="power cut"):
        stats_index_repair(spark, awkward_dir)


def test_retention_preserves_totals_across_failures_late_data_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    observations = union_observations(
        *(read_archive(spark, awkward_dir, kind) for kind in KINDS)
    )
    archive = TieredArchive(spark, str(tmp_path))
    archive.add(observations.filter("id IS DISTINCT FROM '1'"), "most")
    archive.retain(date(2025, 3, 12))
    archive.add(observations.filter("id = '1'"), "stragglers")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Location, "move_to", failing)
        archive.retain(date(2025, 3, 20))
    assert (
        archive.daily_totals().agg(F.sum("observations")).first()[0]
        == observations.count()
    )

    archive.retain(date(2025, 3, 20))
    files_before = set(tmp_path.rglob("*"))
    obsolete_dirs = archive.obsolete_folders()
    archive.retain(date(2025, 3, 20))
    assert set(tmp_path.rglob("*")) == files_before
    assert obsolete_dirs and not any(
        path in file for file in archive.read().inputFiles() for path in obsolete_dirs
    )
    assert_matches_sql(archive.daily_totals(), ARCHIVE_RETENTION_SQL, awkward_dir)


def test_rebuild_imputes_missing_values_per_jam_and_overwrites_both_outputs(
    spark, tmp_path
):
    def jam(jam_id, minute, commune, speed, length):
        return (
            jam_id,
            commune,
            "XA",
            "Sur",
            None,
            speed,
            length,
            None if minute is None else at(minute),
        )

    rows = [
        jam("a", 0, "Alto", 10.0, None),
        jam("a", 0, "Bajo", NAN, -3.0),
        jam("a", 1, "", -1.0, 70.0),
    ]
    rows += [
        jam("a", 4, "Alto", 30.0, None),
        jam("b", 0, "Bajo", None, None),
        jam(None, 0, "Bajo", 1.0, 1.0),
    ]
    table = CuratedJams(spark, str(tmp_path))
    for extra_row in (
        jam("gone", 0, None, None, None),
        jam("c", None, None, None, None),
    ):
        table.rebuild(make_df(spark, JAMS.schema, [*rows, extra_row]))
    expected = [
        (*jam("a", 0, "Alto", 10.0, 70.0), "length"),
        (*jam("a", 1, "Alto", 15.0, 70.0), "commune,speedkmh"),
        (*jam("a", 4, "Alto", 30.0, 70.0), "length"),
        (*jam("b", 0, "Bajo", None, None), ""),
    ]
    assert_same_rows(table.clean(), expected)
    assert_same_rows(
        table.quarantined().select("idjam", "reason"),
        [(None, "no_id"), ("c", "no_time")],
    )
