"""Tests for reports on small datasets with hand-computed expected results."""

import json

from tailback.analytics.alerts import accident_black_spots
from tailback.analytics.crawl import listing_audit
from tailback.analytics.deliveries import conflicting_copies, throughput
from tailback.analytics.episodes import latest_street_state
from tailback.analytics.maps import nearest_jams, tile_counts
from tailback.analytics.network import closure_detours
from tailback.functions.geo import METRES_PER_DEGREE
from tailback.maintenance.documents import infer_field_types
from tailback.schemas import ALERTS, JAMS, MESSAGE_SCHEMA, TABLE_SCHEMAS
from tailback.streaming.revising import StreetStatus
from tests.awkward_data import at, make_df, message
from tests.compare import assert_same_rows, collect_rows


def test_detour_is_fastest_route_over_streets_open_that_day(spark):
    travel_times = {
        "AX": 1,
        "aX": 1,
        "XA": 1,
        "XB": 1,
        "AB": 500,
        "AC": 10,
        "CD": 20,
        "DB": 30,
        "AY": 1,
        "YB": 1,
    }
    jams = [
        ("j", "Alto", "XA", *edge, 3.6, float(seconds), at(0))
        for edge, seconds in travel_times.items()
    ]
    closures = [("X", 0), ("X", 1), ("Y", 1), ("unknown", 1)]
    alerts = [
        ("c", "Alto", "XA", "road_closed", street, at(1440 * day))
        for street, day in closures
    ]
    detours_df = closure_detours(
        make_df(spark, ALERTS.schema, alerts),
        make_df(spark, JAMS.schema, jams + jams[1:2]),
    )
    expected = [
        (10, "X", "A", "B", 2.0),
        (11, "X", "A", "B", 60.0),
        (11, "Y", "A", "B", 60.0),
    ]
    columns = ["day(utc_day)", "closed_street", "from_street", "to_street", "detour_s"]
    assert_same_rows(
        detours_df.selectExpr(columns), [*expected, (11, "unknown", None, None, None)]
    )


def test_nearest_jam_uses_distance_to_path_segments(spark):
    def make_point(east_m, north_m):
        # At 60 degrees north, a degree of longitude is half as long as one of latitude.
        return {
            "x": 2 * east_m / METRES_PER_DEGREE,
            "y": 60 + north_m / METRES_PER_DEGREE,
        }

    def make_response(minute, **records):
        return {
            "url": "/api/georss",
            "response_ts": at(minute),
            "body": json.dumps(records),
        }

    locations = {
        "beside": (0, 0),
        "at the limit": (5000, 350),
        "too far": (5000, 351),
        "east": (1030, 40),
    }
    captures = [
        make_response(
            0,
            alerts=[
                {"id": name, "spot": make_point(*coords)}
                for name, coords in locations.items()
            ],
        ),
        make_response(
            10,
            jams=[
                {
                    "id": "motorway",
                    "path": [make_point(-900_000, 100), None, make_point(900_000, 100)],
                }
            ],
        ),
        make_response(-10, jams=[{"id": 7, "path": [make_point(1000, 0)]}]),
        make_response(10.01, jams=[{"id": "too late", "path": [make_point(0, 0)]}]),
    ]
    nearest_df = nearest_jams(
        make_df(spark, TABLE_SCHEMAS["captures"], captures)
    ).select("idalert", "idjam", "distance_m")
    expected = [
        ("beside", "motorway", 100),
        ("at the limit", "motorway", 250),
        ("too far", None, None),
    ]
    assert_same_rows(nearest_df, [*expected, ("east", "7", 50)])


def test_latest_street_state_covers_last_ten_minutes(spark):
    observations = [
        ("jams", "gone", None, 1.0, at(0)),
        ("jams", "a", None, -1.0, at(0, 1)),
        ("jams", "a", None, 8.0, at(5)),
        ("alerts", "a", "police", None, at(9)),
        ("alerts", "b", "Hazard", None, at(9)),
        ("alerts", "b", "", None, at(10)),
    ]
    df = make_df(
        spark,
        StreetStatus.SIGHTING,
        [("XA", "Alto", "Sur", *observation) for observation in observations],
    )
    assert collect_rows(latest_street_state(df)) == [
        ("XA", "Alto", "Sur", at(10), 1, 2, 8.0, "HAZARD,POLICE")
    ]


def test_black_spots_deduplicate_reports_and_count_secondary_accidents(spark):
    reports = [
        ("a", 0),
        ("a", 8),
        ("same", 15),
        ("second", 70),
        ("second", 75),
        ("much later", 300),
    ]
    df = make_df(
        spark,
        ALERTS.schema,
        [
            (alert_id, "Alto", "XA", "ACCIDENT", "Sur", at(minute))
            for alert_id, minute in reports
        ],
    )
    assert collect_rows(accident_black_spots(df)) == [
        ("XA", "Alto", "Sur", 3, 4, 1, 20 * 60_000, at(300))
    ]


def test_only_duplicates_with_different_values_are_conflicts(spark):
    duplicates = [
        ("equal", 5.0, "Sur"),
        ("equal", 5.0, "Sur"),
        ("changed", 5.0, "Sur"),
        ("changed", 25.0, None),
    ]
    messages = [
        message(
            JAMS,
            offset,
            at(offset),
            idjam=jam_id,
            speedkmh=speed,
            streetname=street,
            timestamp=at(0),
        )
        for offset, (jam_id, speed, street) in enumerate(duplicates)
    ]
    conflicts_df = conflicting_copies(make_df(spark, MESSAGE_SCHEMA, messages))
    assert collect_rows(conflicts_df) == [
        ("jams", "changed", at(0), 2, "speedkmh,streetname", True, 60_000)
    ]


def test_peak_throughput_uses_busiest_minute(spark):
    arrivals = [
        (0, 0, b"ab"),
        (0.5, 0, None),
        (7, 0, b"c"),
        (7.2, 1, b"d"),
        (7.9, 2, b"e"),
    ]
    log = [
        (at(minute), partition, offset, value, "jams")
        for offset, (minute, partition, value) in enumerate(arrivals)
    ]
    assert collect_rows(throughput(make_df(spark, MESSAGE_SCHEMA, log))) == [
        ("jams", at(0).date(), 5, 5, 2, at(7), 3, 2)
    ]


def test_listing_audit_reports_first_problem_per_view(spark):
    cities = {
        "fine": "A",
        "unvisited": "AB",
        "conflicting_city": "AB",
        "listed_twice": "AA",
        "unlisted": "",
    }
    views = [(1, url, city) for url in cities for city in cities[url]]
    visits = [
        (visit_id, url, None, at(0))
        for visit_id, url in enumerate(cities)
        if url != "unvisited"
    ]
    tables = make_df(spark, "file_id long, url string, city string", views), make_df(
        spark, TABLE_SCHEMAS["captures"], visits
    )
    problems_df = listing_audit(*tables).select("url", "problem")
    assert_same_rows(
        problems_df, [(url, None if url == "fine" else url) for url in cities]
    )


def test_jam_is_counted_once_per_tile_containing_its_points(spark):
    points = [
        ("jams", 5.0, -10.0, 10.0),
        ("jams", 5.0, -20.0, 20.0),
        ("jams", 5.0, 10.0, -10.0),
    ]
    points += [("alerts", None, 20.0, -20.0)]
    schema = "id string, timestamp timestamp, topic string, speedkmh double, longitude double, latitude double"
    tiles_df = tile_counts(
        make_df(spark, schema, [("a", at(1), *point) for point in points]), zoom=1
    )
    assert_same_rows(tiles_df, [(1, at(0), 0, 0, 1, 1, 0), (1, at(0), 1, 1, 1, 1, 1)])


def test_field_mapping_uses_first_non_null_type(spark):
    bodies = ['{"n": null}', '{"n": "7"}', '{"n": 7}', '{"n": 7.5}']
    requests_df = make_df(
        spark,
        TABLE_SCHEMAS["index_requests"],
        [(i, "jams", "a", body, at(i)) for i, body in enumerate(bodies)],
    )
    expected = [
        ("jams", "n", "string", 1, at(1), "string"),
        ("jams", "n", "number", 2, at(2), "string"),
    ]
    assert_same_rows(infer_field_types(requests_df), expected)
