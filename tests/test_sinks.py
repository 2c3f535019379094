"""Test the table sinks and the options passed to external connectors."""

import json
import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.streaming import DataStreamReader

from tailback.filesystem import Location
from tailback.schemas import JAMS, LONG, STRING, TIMESTAMP, schema_of
from tailback.sinks.external import Cassandra, Elasticsearch, create_table_statement
from tailback.sinks.tables import AppendTable, KeyedTable
from tailback.sources.topics import KafkaTopics
from tests.awkward_data import NOON, at, make_df
from tests.compare import assert_same_rows, collect_rows

ROW_SCHEMA = schema_of(key=STRING, time=LONG, text=STRING, hits=LONG)


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = AppendTable(spark, tmp_path, ROW_SCHEMA)
    assert table.read().isEmpty()
    for tag in ("a-1", "a-1", "1", "a-11"):
        table.append(make_df(spark, ROW_SCHEMA, [("k", 1, tag, 1)]), tag)
    assert_same_rows(table.read().select("text"), [("a-1",), ("1",), ("a-11",)])
    assert_same_rows(spark.read.parquet(str(tmp_path)).drop("commit"), table.read())
    with pytest.raises(ValueError, match="tag"):
        table.append(table.read(), "../elsewhere")


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = AppendTable(spark, tmp_path, ROW_SCHEMA)
    table.append(make_df(spark, ROW_SCHEMA, [("k", 1, "a", 1)]), "a")
    counts_before = table.read().groupBy("key").count()
    table.append(table.read(), "b")
    assert_same_rows(
        counts_before.union(table.read().groupBy("key").count()), [("k", 1), ("k", 2)]
    )


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_upsert_keeps_latest_row_and_sums_counters(spark, tmp_path, fan_in):
    table = KeyedTable(spark, tmp_path, ROW_SCHEMA, ["key"], ["time"], ["hits"], fan_in)
    batches = [
        [
            ("a", 5, "z", 1),
            ("a", 4, "older", 1),
            (None, None, "untimed", 1),
            ("tie", 1, "z", 1),
        ],
        [("a", 3, "late", 1), (None, 0, None, 1), ("tie", 1, "later write", 1)],
        [("b", None, "new", 1)],
    ]
    for batch_id in (0, 1, 1, 2, 0):
        table.upsert(make_df(spark, ROW_SCHEMA, batches[batch_id]), f"batch-{batch_id}")
    expected = [
        ("a", 5, "z", 3),
        (None, 0, None, 2),
        ("tie", 1, "later write", 2),
        ("b", None, "new", 1),
    ]
    assert_same_rows(table.read(), expected)
    assert table.changes().count() == 7
    assert len(table.obsolete_folders()) == (0 if fan_in == 16 else 2)
    table.compact()
    assert_same_rows(KeyedTable.open(spark, tmp_path).read(), expected)


def test_compaction_rewrites_rows_once_per_level_and_obsolete_folders_are_removable(
    spark, tmp_path
):
    table = KeyedTable(
        spark, tmp_path / "table", ROW_SCHEMA, ["key"], counters=["hits"], fan_in=3
    )
    batches = [
        make_df(
            spark,
            ROW_SCHEMA,
            [(str(batch_id), 0, "own", 1), (None, 0, str(batch_id), 1)],
        )
        for batch_id in range(12)
    ]
    for batch_id, batch in enumerate(batches):
        table.upsert(batch, f"batch-{batch_id}")
    stored_df = spark.read.parquet(str(tmp_path / "table"))
    assert [
        stored_df.filter(stored_df.key == key).count() for key in ("0", "8", "9")
    ] == [3, 3, 2]

    ignore_obsolete = shutil.ignore_patterns(
        *(Path(folder).name for folder in table.obsolete_folders())
    )
    vacuumed = KeyedTable.open(
        spark,
        shutil.copytree(
            tmp_path / "table", tmp_path / "trimmed", ignore=ignore_obsolete
        ),
    )
    vacuumed.upsert(batches[-1], "batch-11")
    assert_same_rows(
        vacuumed.read(),
        [
            *((str(batch_id), 0, "own", 1) for batch_id in range(12)),
            (None, 0, "11", 12),
        ],
    )
    assert KeyedTable.open(spark, tmp_path / "nothing") is None


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ROW_SCHEMA, ["key"])
    table.upsert(make_df(spark, ROW_SCHEMA, [("0", 0, "kept", 1)]), "first")
    df = spark.range(0, 40, 1, 8).select(
        col("id").cast("string").alias("key"), col("id").alias("time")
    )
    failing_df = df.withColumn("text", when(df.time == 39, raise_error("disk on fire")))
    with pytest.raises(Exception, match="disk on fire"):
        table.upsert(failing_df, "next", unique=True)
    assert collect_rows(table.read()) == [("0", 0, "kept", 1)]
    table.upsert(df, "next")
    assert table.read().count() == 40


def test_upsert_io_does_not_grow_with_commit_history(spark, tmp_path, monkeypatch):
    list_calls = []
    list_partitions = Location.partitions
    monkeypatch.setattr(
        Location,
        "partitions",
        lambda *args: list_calls.append(1) or list_partitions(*args),
    )

    def measure_batch_io(batch_number):
        table_dir = tmp_path / str(batch_number)
        for commit_number in range(batch_number - 2):
            (table_dir / f"commit={commit_number:012d}.batch-{commit_number}").mkdir(
                parents=True
            )
        (table_dir / f"commit={batch_number - 2:012d}._merged-2-0").mkdir()
        table = KeyedTable(spark, table_dir, ROW_SCHEMA, ["key"])
        list_calls.clear()
        assert (
            table.upsert(make_df(spark, ROW_SCHEMA, [("k", 1, "a", 1)]), "next").number
            == batch_number - 1
        )
        return len(list_calls), len(list(table_dir.rglob("*.parquet")))

    assert measure_batch_io(500) == measure_batch_io(5) == (0, 1)


def test_alternating_writers_see_each_others_commits(spark, tmp_path):
    writers = [AppendTable(spark, tmp_path, ROW_SCHEMA) for _ in range(2)]
    for index, tag in enumerate("aabcb"):
        writers[index % 2].append(make_df(spark, ROW_SCHEMA, [("k", 1, tag, 1)]), tag)
    assert (
        list(writers[0].commits())
        == list(writers[1].commits())
        == [(0, "a"), (1, "b"), (2, "c")]
    )


def test_day_partitioned_table_merges_only_days_in_multiple_commits(
    spark, tmp_path, monkeypatch
):
    schema = schema_of(time=TIMESTAMP, text=STRING)
    table = KeyedTable(spark, tmp_path, schema, ["time"], day_of="time")
    table.upsert(
        make_df(spark, schema, [(at(-1440), "settled"), (at(0), "old"), (None, "old")]),
        "first",
    )
    table.upsert(
        make_df(spark, schema, [(at(0), "new"), (None, "new"), (at(1440), "fresh")]),
        "second",
    )
    merged_row_counts = []
    original_merge = KeyedTable._merge
    monkeypatch.setattr(
        KeyedTable,
        "_merge",
        lambda *args: merged_row_counts.append(args[1].count())
        or original_merge(*args),
    )
    expected = [
        (at(-1440), "settled"),
        (at(0), "new"),
        (None, "new"),
        (at(1440), "fresh"),
    ]
    assert_same_rows(KeyedTable(spark, tmp_path, schema, ["time"]).read(), expected)
    assert merged_row_counts == [4]
    table.compact()
    assert_same_rows(KeyedTable.open(spark, tmp_path).read(), expected)


def test_reopening_table_with_different_key_raises(spark, tmp_path):
    KeyedTable(spark, tmp_path, ROW_SCHEMA, ["key"])
    with pytest.raises(ValueError, match="different table"):
        KeyedTable(spark, tmp_path, ROW_SCHEMA, ["key", "time"])


@pytest.fixture
def saves(monkeypatch):
    """Mock DataFrameWriter.save and record its rows and options, since the real connectors need running servers."""
    calls = []
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, **options: calls.append((collect_rows(writer._df), options)),
    )
    return calls


def test_kafka_records_are_mapped_to_message_schema(spark, monkeypatch, saves):
    loads = []
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records = make_df(spark, schema, [(None, b"{}", "jams", 2, 7, NOON)])
    for reader in (DataFrameReader, DataStreamReader):
        monkeypatch.setattr(
            reader, "load", lambda _, **options: loads.append(options) or records
        )
    topics = KafkaTopics(
        spark, "broker.example:9092", "latest", {"maxOffsetsPerTrigger": "5"}
    )
    assert (
        collect_rows(topics.read("jams", "alerts"))
        == collect_rows(topics.stream("jams"))
        == [(NOON, 2, 7, b"{}", "jams")]
    )
    assert [(load["subscribe"], load["startingOffsets"]) for load in loads] == [
        ("jams,alerts", "earliest"),
        ("jams", "latest"),
    ]
    topics.publish(records, "batch")
    assert saves == [
        (
            [("jams", b"{}")],
            {
                "format": "kafka",
                "mode": "append",
                "kafka.bootstrap.servers": "broker.example:9092",
            },
        )
    ]


def test_documents_with_equal_keys_get_equal_ids(spark, saves):
    df = make_df(
        spark,
        "a string, b string, n long",
        [("x", None, 1), ("x", None, 2), (None, "x", 3)],
    )
    Elasticsearch("search.example").write(df, "counts", ["a", "b"])
    [(documents, options)] = saves
    assert documents[0][-1] == documents[1][-1] != documents[2][-1]
    assert (options["es.resource"], options["es.mapping.id"]) == (
        "counts",
        "document_key",
    )


def test_json_documents_use_per_row_index_and_id(spark, saves):
    rows = [("jams", 'a"1', ' {"n": [1]}'), ("alerts", "b", "{ }")]
    Elasticsearch("search.example").put(
        make_df(spark, "index_name string, document_key string, body string", rows)
    )
    [(documents, options)] = saves
    expected = [
        {"index_name": index, "document_key": key, **json.loads(body)}
        for index, key, body in rows
    ]
    assert [json.loads(text) for (text,) in documents] == expected
    assert (options["es.resource"], options["es.mapping.id"]) == (
        "{index_name}",
        "document_key",
    )


def test_cassandra_sink_replaces_null_and_empty_keys(spark, saves):
    keys = JAMS.table_keys(history=True)
    Cassandra("db.example", "traffic").write(
        make_df(spark, JAMS.schema, [{}, {"idjam": ""}]), "jams", keys
    )
    [(rows, options)] = saves
    assert [(row[0], row[-1].timestamp()) for row in rows] == [
        ("(none)", 0),
        ("(empty)", 0),
    ]
    assert (options["keyspace"], options["table"]) == ("traffic", "jams")
    assert create_table_statement("traffic", "jams", JAMS.schema, keys).endswith(
        "PRIMARY KEY (idjam, timestamp));"
    )
