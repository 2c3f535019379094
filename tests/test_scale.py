"""Test scalability on large and skewed data: hot keys, broadcasts, pruning and the shared checkpoint directory."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from tailback.analytics import crawl, network
from tailback.operators import graphs, groups, skew
from tailback.plans import catalog, equivalent_sql, streets
from tailback.schemas import JAMS
from tailback.session import (
    materialize,
    materialize_measured,
    session_settings,
    get_shared_dir,
    spill_to_table,
)
from tailback.sources.tables import read_archive
from tests.awkward_data import make_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

PLANS = catalog()
PLANS_WITH_HOT_PATH = [
    "accident_black_spots",
    "alert_incidents",
    "alert_speed_impact",
    "commune_dashboard",
    "congestion_rollup",
    "jam_archive_curate",
    "jam_lifecycles",
    "jams_area_counts",
    "jams_dedup",
    "store_reconcile",
    "stream_jam_state_changes",
    "stream_speed_vs_usual",
    "stream_street_episodes",
    "street_reliability",
    "view_snapshot_changes",
    "weekly_speed_profile",
]


def half_of_the_keys(rows, keys):
    return pmod(xxhash64(*keys), lit(2)) == 0


@pytest.mark.parametrize("name", PLANS_WITH_HOT_PATH)
def test_hot_key_handling_matches_sql(spark, awkward_dir, name, monkeypatch):
    monkeypatch.setattr(skew, "_hot_keys", half_of_the_keys)
    assert_matches_sql(
        PLANS[name](spark, awkward_dir), equivalent_sql(PLANS[name]), awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["jam_speed_forecast", "unusual_traffic_scores", "jam_identity_recovery"]
)
def test_hot_key_handling_preserves_scores(spark, awkward_dir, name, monkeypatch):
    plan = PLANS[name]
    expected = collect_rows(plan(spark, awkward_dir))
    monkeypatch.setattr(skew, "_hot_keys", half_of_the_keys)
    assert_same_rows(plan(spark, awkward_dir), expected)


def test_gridlock_clusters_exceeding_array_limit_match_sql(spark, awkward_dir):
    result = network.gridlock_clusters(
        read_archive(spark, awkward_dir, JAMS), max_rows_in_array=3
    )
    assert_matches_sql(result, streets.GRIDLOCK_CLUSTERS_SQL, awkward_dir)


@pytest.mark.parametrize(
    ("min_rows", "expected"), [("1000", {None}), ("100000", set())]
)
def test_hot_key_detection_respects_min_rows(spark, min_rows, expected):
    df = spark.range(90_000).withColumn("key", when(col("id") % 3 > 0, col("id") % 100))
    with session_settings(spark, {skew.MIN_HOT_ROWS_SETTING: min_rows}):
        result = skew.transform_per_group(
            df,
            ["key"],
            lambda regular_df: regular_df.limit(0),
            if_hot=lambda hot_df: hot_df,
        )
    assert {key for (key,) in collect_rows(result.select("key").distinct())} == expected


def test_group_aggregate_join_splits_skewed_partition(spark, capsys):
    df = spark.range(0, 300_000, 1, 8).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 20_000)
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, scaled_down_conf):
        result = groups.with_group_aggregates(
            df, ["key"], F.count("*").alias("size")
        ).filter("id + size < 100")
        result.collect()
        result.explain()
    assert "skew=true" in capsys.readouterr().out


def test_page_rank_splits_hub_and_iterates_without_shuffling_edges(
    spark, capsys, monkeypatch
):
    edges = [(0, node, node) for node in range(1, 60)] + [
        (node, node // 2, 1) for node in range(1, 40)
    ]
    weights = np.zeros((60, 60))
    for source, target, weight in edges:
        weights[source, target] = weight
    weights[40:] = 1
    expected = np.full(60, 1 / 60)
    for _ in range(3):
        expected = (
            0.85 * expected @ (weights / weights.sum(axis=1, keepdims=True)) + 0.15 / 60
        )

    def explain_and_materialize(rows, measure):
        rows.explain("formatted")
        return materialize_measured(rows, measure)

    monkeypatch.setattr(graphs, "materialize_measured", explain_and_materialize)
    monkeypatch.setattr(groups, "_MAX_BROADCAST_ROWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        edges_df = make_df(spark, "source long, target long, weight long", edges)
        scores = dict(
            collect_rows(
                graphs.page_rank(
                    edges_df, iterations=3, damping=0.85, edges_per_task=16
                )
            )
        )
    assert scores == pytest.approx(dict(enumerate(expected)))
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any("share#" in node for node in shuffles)


def test_top_per_group_limits_before_the_shuffle(spark, capsys):
    groups.top_per_group(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 10
    ).explain()
    assert "10, Partial" in capsys.readouterr().out


@pytest.mark.parametrize(("count", "is_broadcast"), [(100, True), (10**9, False)])
def test_broadcast_depends_on_row_count(spark, capsys, count, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(1000).join(
            groups.broadcast_if_small(spark.range(100), count), "id"
        ).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("jams_area_counts", "LessThan(speedkmh,20.0)", "streetname"),
        ("jams_window_counts", "EqualTo(topic,jams)", "arrived_at"),
        ("responses_filter", "StringContains(url,/api/georss)", "body"),
        ("top_congested_streets", "IsNotNull(streetname)", "length"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, data_dir, capsys, name, pushed, unread
):
    PLANS[name](spark, data_dir).explain("formatted")
    lines = capsys.readouterr().out.splitlines()
    assert any(pushed in line for line in lines if line.startswith("PushedFilters"))
    assert not any(unread in line for line in lines if line.startswith("ReadSchema"))


def test_field_census_does_not_shuffle_response_bodies(
    spark, data_dir, capsys, monkeypatch
):
    monkeypatch.setattr(crawl, "materialize", lambda rows: rows)
    PLANS["payload_field_census"](spark, data_dir).explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any("body" in node for node in shuffles)


def test_field_census_does_not_broadcast_responses(
    spark, data_dir, capsys, monkeypatch
):
    def materialize_and_explain(rows):
        materialized_df = materialize(rows)
        rows.explain()
        return materialized_df

    monkeypatch.setattr(crawl, "materialize", materialize_and_explain)
    PLANS["payload_field_census"](spark, data_dir)
    plan = capsys.readouterr().out
    assert "visit_id" in plan and "Broadcast" not in plan


def test_intermediate_results_are_written_to_shared_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in spill_to_table(spark.range(3), "numbers").inputFiles()
    )
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shared_dir_updates_when_builder_changes_checkpoint_dir(spark, tmp_path):
    def get_session(checkpoint_dir):
        return SparkSession.builder.config(
            "spark.checkpoint.dir", checkpoint_dir
        ).getOrCreate()

    original_dir = spark.conf.get("spark.checkpoint.dir")
    assert original_dir in get_shared_dir(spark)
    try:
        session = get_session(f"{tmp_path}/")
        shared_dir = get_shared_dir(session)
        assert str(tmp_path) in shared_dir and get_shared_dir(session) == shared_dir
    finally:
        get_session(original_dir)
    assert original_dir in get_shared_dir(spark)


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
