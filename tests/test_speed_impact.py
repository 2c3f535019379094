"""Test edge cases and shuffle volume when computing jam speeds around alerts. All test data is synthetic."""

import re

import pytest

from tailback.analytics.alerts import speed_impact
from tailback.operators import skew
from tailback.schemas import ALERTS, JAMS
from tailback.session import session_settings
from tests.awkward_data import at, make_df
from tests.compare import assert_same_rows

PLACE = {"country": "XA", "commune": "Alto", "streetname": "Sur"}
N_READINGS = 3_000


def alert(alert_id, timestamp, **overrides):
    return {**PLACE, "idalert": alert_id, "timestamp": timestamp, **overrides}


def make_reading(speed, timestamp, **overrides):
    return {**PLACE, "speedkmh": speed, "timestamp": timestamp, **overrides}


def run_speed_impact(spark, alerts, readings):
    return speed_impact(
        make_df(spark, ALERTS.schema, alerts), make_df(spark, JAMS.schema, readings)
    )


def count_shuffled_rows(executed_df, capsys):
    executed_df.explain("formatted")
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    return sum(map(float, counts))


def test_each_reading_is_shuffled_once(spark, capsys):
    result = run_speed_impact(
        spark,
        [alert("a", at(20))],
        [make_reading(5.0, at(minute)) for minute in range(N_READINGS)],
    )
    assert [row[-4:] for row in result.collect()] == [(15, 5.0, 15, 5.0)]
    assert N_READINGS <= count_shuffled_rows(result, capsys) < 1.1 * N_READINGS


def test_hot_key_readings_are_deduplicated_before_shuffle(spark, capsys):
    with session_settings(spark, {skew.MIN_HOT_ROWS_SETTING: "100"}):
        result = run_speed_impact(
            spark,
            [alert("a", at(20))],
            [make_reading(5.0, at(21))] * N_READINGS + [make_reading(9.0, at(10))],
        )
    assert [row[-4:] for row in result.collect()] == [(1, 9.0, 1, 5.0)]
    assert 0 < count_shuffled_rows(result, capsys) < 0.1 * N_READINGS


def test_partition_count_scales_with_reading_count(spark, capsys):
    with session_settings(spark, {skew.ROWS_PER_TASK_SETTING: str(N_READINGS // 30)}):
        run_speed_impact(
            spark,
            [alert("a", at(20))],
            [make_reading(5.0, at(minute)) for minute in range(N_READINGS)],
        ).explain()
    assert (
        int(
            re.search(
                r"hashpartitioning\([^)]*_block[^)]*, (\d+)\)", capsys.readouterr().out
            )[1]
        )
        >= 30
    )


@pytest.mark.parametrize("min_hot_rows", ["0", "25000"])
def test_deduplicates_only_identical_readings_and_ignores_invalid_rows(
    spark, min_hot_rows
):
    alerts = [
        alert("a", at(20)),
        alert("a", at(25)),
        alert("a", at(20), typealert=""),
        alert("b", at(35)),
    ]
    alerts += [alert("c", at(20), streetname=""), alert("d", at(20), commune=None)]
    alerts += [alert(None, at(20)), alert("e", None)]
    readings = [
        make_reading(8.0, at(5)),
        make_reading(8.0, at(5), idjam=""),
        make_reading(2.0, at(5), length=float("nan")),
    ]
    readings += [
        make_reading(0.0, at(20)),
        make_reading(-0.0, at(20)),
        make_reading(3.0, at(20)),
        make_reading(7.0, at(35)),
    ]
    readings += [
        make_reading(speed, at(21))
        for speed in (None, -1.0, float("nan"), float("inf"))
    ]
    readings += [
        make_reading(1e300, at(4)),
        make_reading(1.0, None),
        make_reading(1.0, at(21), streetname=None),
        {},
    ]
    with session_settings(spark, {skew.MIN_HOT_ROWS_SETTING: min_hot_rows}):
        result = run_speed_impact(spark, alerts * 2, readings * 2)
    expected = [
        ("a", None, at(20), 3, 6.0, 2, 1.5),
        ("a", "", at(20), 3, 6.0, 2, 1.5),
        ("b", None, at(35), 2, 1.5, 1, 7.0),
        ("c", None, at(20), 0, None, 0, None),
    ]
    assert_same_rows(result.drop(*PLACE), expected)
