"""Test reports with no SQL equivalent against brute-force results or their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from math import sqrt
from random import Random

import pytest
from pyspark.sql.functions import lit

from tailback.analytics.estimates import (
    daily_jam_sketches,
    distinct_jam_estimates,
    stratified_sample,
)
from tailback.analytics.street_names import resolve_misspellings
from tailback.plans import congestion, crawl, estimates, streets
from tailback.plans.shared_sql import IN_COMMUNE, RESPONSES_CTE, UTC_DAY
from tailback.schemas import COMMUNE, JAMS
from tailback.sources.tables import read_archive
from tests.awkward_data import NOON, make_df
from tests.compare import assert_matches_sql, assert_same_rows, connect, collect_rows


def is_one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    first_diff = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), len(a)
    )
    return a[first_diff + (len(a) == len(b)) :] == b[first_diff + 1 :]


def resolve_names_brute_force(names):
    groups = {name: {name} for name in names}
    for left, right in combinations(names, 2):
        if left[:2] == right[:2] and is_one_edit_apart(
            left[2].lower(), right[2].lower()
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (*name, len(group), min((-uses, text) for *_, text, uses in group)[1])
        for name, group in groups.items()
    ]


def test_street_name_resolution_matches_brute_force(spark, tables_dir):
    names = connect(tables_dir).sql(
        "SELECT country, commune, streetname, count(*) FROM (FROM jam_archive UNION ALL BY NAME FROM alert_archive)"
        f" WHERE {IN_COMMUNE} AND streetname <> '' GROUP BY ALL"
    )
    assert_same_rows(
        streets.street_name_resolution(spark, tables_dir),
        resolve_names_brute_force(collect_rows(names)),
    )


def test_edit_distance_counts_code_points_at_any_position(spark):
    rng = Random(0)
    long_name = "".join(rng.choices("abc ", k=3000))
    texts = {"".join(rng.choices("aAbñ🚧", k=rng.randint(4, 7))) for _ in range(250)}
    texts |= {
        "x",
        "y",
        "xy",
        "qwe",
        "wqe",
        long_name,
        long_name[:-1] + "z",
        long_name[1:],
        long_name + "zz",
    }
    names = [
        ("XA", rng.choice("CCCD"), text, rng.randint(1, 3)) for text in sorted(texts)
    ]
    result = resolve_misspellings(
        make_df(
            spark, "country string, commune string, streetname string, uses long", names
        )
    )
    assert_same_rows(result, resolve_names_brute_force(names))


def test_detects_edits_in_very_long_names_and_at_chunk_boundaries(spark):
    rng = Random(0)
    huge_name, long_name = (
        "".join(rng.choices("abcdefgñ", k=size)) for size in (200_000, 256)
    )
    groups = {
        huge_name: [
            huge_name[:70_000] + "z" + huge_name[70_001:],
            huge_name[:150_000] + huge_name[150_001:],
        ],
        "zz" + huge_name[2:]: [],
    }
    names = [
        ("XA", "C", name, 1 + (name == canonical), canonical)
        for canonical, typos in groups.items()
        for name in [canonical, *typos]
    ]
    for position in (0, 127, 128, 129, 255):
        for index, replacement in enumerate(
            ["", "z", "z" + long_name[position], long_name[position] + "z"]
        ):
            name_counts = {
                long_name: 2,
                long_name[:position] + replacement + long_name[position + 1 :]: 1,
            }
            names += [
                ("XA", f"{position}-{index}", name, uses, long_name)
                for name, uses in name_counts.items()
            ]
    result = resolve_misspellings(
        make_df(
            spark, "country string, commune string, streetname string, uses long", names
        )
    )
    assert set(collect_rows(result.drop("group_size"))) == set(names)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_jam_identity_recovery_outperforms_per_street_sessionization(
    spark, data_root, scale
):
    input_dir = str(data_root / scale)
    not_null_filter = "idjam NOTNULL AND timestamp NOTNULL"
    tracks = congestion.jam_identity_recovery(spark, input_dir).toArrow()
    connection = connect(input_dir)
    assert_matches_sql(
        tracks.drop("track_id"),
        f"SELECT DISTINCT * FROM jam_archive WHERE {not_null_filter}",
        input_dir,
    )
    connection.register("tracks", tracks)
    sessions_sql = """
        SELECT idjam, (street, count(*) FILTER (pause > INTERVAL 10 MINUTE) OVER (PARTITION BY street ORDER BY seen))
        FROM (
            SELECT idjam, timestamp AS seen, [country, commune, streetname] AS street,
                seen - lag(seen) OVER (PARTITION BY street ORDER BY seen) AS pause
            FROM tracks)"""
    error_sql = """
        SELECT 1 - avg(2 * shared / (of_jam + of_track)) FROM (
            SELECT count(*) OVER (PARTITION BY jam, track) AS shared, count(*) OVER (PARTITION BY jam) AS of_jam,
                count(*) OVER (PARTITION BY track) AS of_track
            FROM ({}) AS pairs(jam, track))"""
    [(tracking_error,)] = collect_rows(
        connection.sql(error_sql.format("SELECT idjam, track_id FROM tracks"))
    )
    [(baseline_error,)] = collect_rows(connection.sql(error_sql.format(sessions_sql)))
    assert tracking_error <= 0.85 * baseline_error


def test_view_cover_is_complete_and_minimal(spark, tables_dir):
    connection = connect(tables_dir)
    view_jams_sql = f"""WITH {RESPONSES_CTE}
        SELECT DISTINCT page_url, id FROM elements WHERE is_feed AND topic = 'jams' AND id NOTNULL"""
    pairs = collect_rows(connection.sql(view_jams_sql))
    result = collect_rows(crawl.view_cover(spark, tables_dir))
    jams_per_view = Counter(view for view, _ in pairs)
    views = collect_rows(connection.sql("SELECT DISTINCT page_url FROM captures"))
    assert_same_rows(
        [row[:2] for row in result], [(view, jams_per_view[view]) for (view,) in views]
    )
    cover = {view for view, _, in_cover in result if in_cover}
    views_per_jam = Counter(jam for view, jam in pairs if view in cover)
    assert views_per_jam.keys() == {jam for _, jam in pairs}
    assert cover == {
        view for view, jam in pairs if view in cover and views_per_jam[jam] == 1
    }


def test_distinct_jam_estimates_are_within_tolerance(spark, tables_dir):
    exact_counts = connect(tables_dir).sql(
        f"SELECT country, commune, {UTC_DAY} AS day, count(*), count(DISTINCT idjam) FROM jam_archive"
        f" WHERE {IN_COMMUNE} AND idjam NOTNULL AND timestamp NOTNULL GROUP BY country, ROLLUP (commune, day)"
    )
    expected = {row[:3]: row[3:] for row in collect_rows(exact_counts)}
    result = collect_rows(estimates.approx_distinct_jams(spark, tables_dir))
    assert len(result) == len(expected)
    for grain, country, commune, day, row_count, estimate in result:
        expected_rows, expected_jams = expected[country, commune, day]
        assert grain == (
            "country" if commune is None else "commune_day" if day else "commune"
        )
        assert row_count == expected_rows and abs(estimate - expected_jams) <= max(
            2, 0.05 * expected_jams
        )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    constant_cols = {"country": lit("XA"), "commune": lit(""), "timestamp": lit(NOON)}
    sketches = daily_jam_sketches(
        spark.range(500_000)
        .selectExpr("string(id) AS idjam")
        .withColumns(constant_cols)
    )
    assert len(sketches.first().sketch) < 17_000
    assert distinct_jam_estimates(sketches).first().jams_estimate == pytest.approx(
        500_000, rel=0.03
    )


def test_percentile_estimates_are_within_one_percent_in_rank(spark, tables_dir):
    values = connect(tables_dir).sql(
        "SELECT country, commune, measure, list(value ORDER BY value)"
        " FROM jam_archive UNPIVOT (value FOR measure IN (speedkmh, length))"
        " WHERE isfinite(value) AND value >= 0 GROUP BY ALL"
    )
    values_by_group = {row[:3]: row[3] for row in collect_rows(values)}
    result = collect_rows(estimates.approx_speed_quantiles(spark, tables_dir))
    assert len(result) == 6 * len(values_by_group)
    for country, commune, measure, percent, size, estimate in result:
        sorted_values = values_by_group[country, commune, measure]
        assert size == len(sorted_values) and estimate in sorted_values
        assert 100 * bisect_left(sorted_values, estimate) <= (percent + 1) * size
        assert 100 * bisect_right(sorted_values, estimate) >= (percent - 1) * size


def test_stratified_sample_is_deterministic_weighted_and_unbiased(spark, tables_dir):
    jams = read_archive(spark, tables_dir, JAMS)
    sample = estimates.jams_stratified_sample(spark, tables_dir)
    assert_same_rows(
        sample, stratified_sample(jams.union(jams).repartition(5), COMMUNE)
    )
    assert sample.drop("weight").exceptAll(jams.distinct()).isEmpty()

    sizes = {
        row[:2]: row[2]
        for row in collect_rows(jams.distinct().groupBy(*COMMUNE).count())
    }
    strata = defaultdict(list)
    for country, commune, weight, is_slow in collect_rows(
        sample.selectExpr(*COMMUNE, "weight", "speedkmh < 20")
    ):
        strata[country, commune].append((weight, bool(is_slow)))
    assert {key: len(rows) for key, rows in strata.items()} == {
        key: min(size, 100) for key, size in sizes.items()
    }
    assert {
        key: sum(weight for weight, _ in rows) for key, rows in strata.items()
    } == pytest.approx(sizes)
    weighted = [pair for rows in strata.values() for pair in rows]
    error = (
        sum(weight for weight, is_slow in weighted if is_slow)
        - jams.distinct().filter("speedkmh < 20").count()
    )
    assert abs(error) <= 4 * sqrt(sum(weight**2 for weight, _ in weighted) / 4)
