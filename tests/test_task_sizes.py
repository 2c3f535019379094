"""Tests that steps which buffer rows in memory scale by partition count rather than partition size."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    substring,
    timestamp_millis,
    timestamp_seconds,
    unix_seconds,
)

from tailback.analytics import congestion, speeds, tracks
from tailback.maintenance.curation import curate
from tailback.operators import skew
from tailback.plans import live
from tailback.session import session_settings
from tailback.streaming.workspace import Workspace
from tests.compare import assert_matches_sql

N_ROWS, N_TASKS = 6_000, 30


@pytest.fixture
def jams(spark):
    row_id = col("id")
    cardinalities = {
        "idjam": 1_000,
        "commune": 3,
        "country": 2,
        "streetname": 12,
        "streetend": 200,
    }
    key_cols = [
        (row_id % cardinality).cast("string").alias(name)
        for name, cardinality in cardinalities.items()
    ]
    metric_cols = [
        (row_id % 1_499 + 1.0).alias(name) for name in ("speedkmh", "length")
    ]
    with session_settings(spark, {skew.ROWS_PER_TASK_SETTING: str(N_ROWS // N_TASKS)}):
        yield spark.range(N_ROWS).select(
            *key_cols, *metric_cols, timestamp_seconds(row_id * 100).alias("timestamp")
        )


@pytest.fixture
def hot_jams(spark, jams):
    """Yield skewed data in which all rows share the same jam ID, street and hour."""
    hot_key = substring(concat(lit("a"), "idjam"), 1, 1)
    key_cols = dict.fromkeys(["idjam", "country", "commune", "streetname"], hot_key)
    with session_settings(spark, {skew.MIN_HOT_ROWS_SETTING: "100"}):
        yield jams.withColumns(
            {**key_cols, "timestamp": timestamp_millis(unix_seconds("timestamp"))}
        )


def min_shuffle_partitions(df, column, capsys):
    """Return the minimum partition count among the shuffles that include the column."""
    df.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    return min(
        int(re.search(r", (\d+)\), [A-Z_]+, ", node)[1])
        for node in shuffles
        if f"{column}#" in node
    )


def test_with_tracks_scales_partition_count(jams, capsys):
    result_df = tracks.with_tracks(jams)
    assert min_shuffle_partitions(result_df, "idjam", capsys) >= N_TASKS
    assert result_df.count() == N_ROWS


@pytest.mark.parametrize("min_hot_rows", ["100", "25000"])
def test_street_reliability_scales_partition_count_with_and_without_hot_keys(
    spark, jams, capsys, min_hot_rows
):
    with session_settings(spark, {skew.MIN_HOT_ROWS_SETTING: min_hot_rows}):
        assert (
            min_shuffle_partitions(speeds.street_reliability(jams), "_rest", capsys)
            >= N_TASKS
        )


def test_daily_delay_scales_partition_count(jams, capsys):
    assert min_shuffle_partitions(speeds.daily_delay(jams), "length", capsys) >= N_TASKS


def test_commune_imputation_scales_partition_count(jams, capsys):
    assert min_shuffle_partitions(curate(jams), "idjam", capsys) >= N_TASKS


def test_usual_speeds_scales_partition_count(jams, capsys):
    assert min_shuffle_partitions(speeds.usual_speeds(jams), "_rest", capsys) >= N_TASKS


def test_lifecycles_scales_partition_count(jams, capsys):
    assert (
        min_shuffle_partitions(congestion.lifecycles(jams), "_rest", capsys) >= N_TASKS
    )


def test_weekly_profile_scales_partition_count(jams, capsys):
    assert (
        min_shuffle_partitions(speeds.weekly_profile(jams), "_rest", capsys) >= N_TASKS
    )


def test_large_usual_speeds_lookup_uses_shuffled_hash_join_without_sort(
    spark, data_dir, capsys, monkeypatch
):
    original_append = Workspace.append

    def explain_then_append(workspace, stream, name):
        stream.explain()
        original_append(workspace, stream, name)

    monkeypatch.setattr(Workspace, "append", explain_then_append)
    monkeypatch.setattr(skew, "_LOOKUP_BYTES", 2_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = live.stream_speed_vs_usual(spark, data_dir)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
    assert_matches_sql(result_df, live.STREAM_SPEED_VS_USUAL_SQL, data_dir)


def test_lifecycles_scales_partition_count_for_hot_key(hot_jams, capsys):
    result_df = congestion.lifecycles(hot_jams)
    assert min_shuffle_partitions(result_df, "timestamp", capsys) >= N_TASKS
    assert [row.sightings for row in result_df.collect()] == [N_ROWS]


def test_weekly_profile_scales_partition_count_for_hot_key(hot_jams, capsys):
    result_df = speeds.weekly_profile(hot_jams)
    assert min_shuffle_partitions(result_df, "_seed", capsys) >= N_TASKS
    median = hot_jams.agg(F.median("speedkmh")).first()[0]
    assert result_df.select("sightings", "median_speed").collect() == [(N_ROWS, median)]
