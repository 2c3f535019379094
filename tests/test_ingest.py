"""Tests for view lists, response selection and payload parsing. Malformed bodies and files are synthetic."""

import csv
import io
import json
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tailback.analytics.crawl import visit_outcomes
from tailback.ingest.collector import (
    feed_observations,
    publish_captures,
    publish_listed_views,
)
from tailback.ingest.payloads import parse_bodies
from tailback.ingest.responses import ResponseFilter
from tailback.ingest.views import load_views
from tailback.plans import collector
from tailback.schemas import TABLE_SCHEMAS, TOPICS
from tailback.sources.tables import read_table, read_view_files
from tailback.sources.topics import FileTopics
from tests.awkward_data import NOON, make_df, mutate_json
from tests.compare import assert_same_rows, connect, collect_rows

FEED_URL = "https://map.example/api/georss"


def response(visit_id, delay_seconds, body, url=FEED_URL, seq=None):
    received_at = NOON + timedelta(seconds=delay_seconds)
    return (
        visit_id,
        "page",
        "Norte",
        NOON,
        int(delay_seconds) if seq is None else seq,
        received_at,
        url,
        body,
    )


def test_views_are_validated_before_trimming(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'url,city\nu1, A B\nu2,\n,C\nu3,  \nu4,""\nu5,D', encoding="utf-8"
    )
    (tmp_path / "b.csv").write_text(
        'city,url\r\n"E,\n""e""", u6\t\r\n', encoding="utf-8"
    )
    views = load_views(read_view_files(spark, str(tmp_path))).drop("file_id")
    assert_same_rows(views, [("u1", "A B"), ("u3", ""), ("u5", "D"), ("u6", 'E,\n"e"')])


def test_long_and_wide_records_are_not_truncated(spark):
    city = 'a"" ' * 100_000 + "z"
    csv_text = "x," * 5000 + "url,city\n" + "," * 5000 + f'u,"{city}"'
    views = load_views(
        make_df(spark, TABLE_SCHEMAS["view_lists"], [(1, "wide.csv", csv_text)])
    )
    assert collect_rows(views) == [(1, "u", city.replace('""', '"'))]


def test_views_match_python_csv_reader(spark, tables_dir):
    expected = [
        (file_id, record["url"].strip(), record["city"].strip())
        for file_id, csv_text in collect_rows(
            connect(tables_dir).sql("SELECT file_id, csv_text FROM view_lists")
        )
        for record in csv.DictReader(io.StringIO(csv_text or "", newline=""))
        if record.get("url") and record.get("city")
    ]
    assert_same_rows(collector.map_views_load(spark, tables_dir), expected)


def test_visit_uses_last_feed_response_without_fallback(spark):
    valid_body = '{"alerts":[{"id":1}]}'
    captures = [
        *(
            response(1, 1, "{"),
            response(1, 5, valid_body),
            response(1, 8, "{", url="https://map.example/tiles"),
        ),
        *(response(2, 1, valid_body), response(2, 5, '{"alerts":[')),
        *(response(3, -1, valid_body), response(3, 10, valid_body)),
        *(response(4, 0, valid_body, seq=2), response(4, 9, "{}", seq=1)),
        *(
            response(visit, 1, body)
            for visit, body in enumerate(
                ["null", " false", "-0.0e3", '""', None], start=5
            )
        ),
        *(
            response(visit, 1, body)
            for visit, body in enumerate(
                ["{}", "[]", "1", '{"jams":[7,null]}'], start=10
            )
        ),
    ]
    expected = [
        (1, "ok", 0, 1),
        (2, "invalid_json", 0, 0),
        (3, "no_response", 0, 0),
        (4, "ok", 0, 1),
    ]
    expected += [(visit, "invalid_json", 0, 0) for visit in range(5, 10)]
    expected += [(visit, "no_alerts", int(visit == 13), 0) for visit in range(10, 14)]
    assert_same_rows(
        visit_outcomes(make_df(spark, TABLE_SCHEMAS["captures"], captures)), expected
    )


def test_usable_flag_matches_python_json_parser_on_fuzzed_bodies(spark):
    rng = Random(0)
    seed_bodies = [
        '{"jams":[{"id":1},null,"a"],"alerts":[]}',
        '[1,"x"]',
        '"a"',
        "10",
        "-0.0",
        "null",
    ]
    bodies = [mutate_json(rng, rng.choice(seed_bodies)) for _ in range(4000)]
    bodies += [
        seed_bodies[0] + suffix for suffix in (',"end of frame"', '],"x":[1', "]")
    ]

    def has_data(body):
        try:
            return json.loads(body) not in (None, False, "")
        except ValueError:
            return False

    parsed = parse_bodies(
        make_df(spark, "text string, body string", [(body, body) for body in bodies])
    )
    assert_same_rows(
        parsed.select("text", "usable"), [(body, has_data(body)) for body in bodies]
    )


def test_response_filter_is_configurable(spark):
    captures = make_df(
        spark,
        TABLE_SCHEMAS["captures"],
        [response(1, 1, "a"), response(1, 20, "b", url="/v2/feed")],
    )
    assert (
        ResponseFilter("/v2/", timedelta(seconds=30)).chosen(captures).first().body
        == "b"
    )


def test_malformed_elements_do_not_affect_valid_elements(spark):
    jams = [
        {"id": 1, "speedKMH": "5", "length": 2},
        None,
        7,
        '{"id":9}',
        {"id": "x", "city": "Sur"},
    ]
    body = json.dumps({"jams": jams, "alerts": {"id": 1}})
    observations = feed_observations(
        make_df(spark, TABLE_SCHEMAS["captures"], [response(1, 1.0019, body)])
    )
    timestamp = NOON + timedelta(seconds=1.001)
    expected = [
        ("1", None, None, 2.0),
        (None,) * 4,
        (None,) * 4,
        ("x", "Sur", None, None),
    ]
    assert_same_rows(
        observations.select(
            "topic", "timestamp", "id", "commune", "speedkmh", "length"
        ),
        [("jams", timestamp, *fields) for fields in expected],
    )


def test_crawl_report_matches_published_message_counts(spark, awkward_dir, tmp_path):
    topics = FileTopics(spark, tmp_path)
    tables = [
        read_table(spark, awkward_dir, name) for name in ("view_lists", "captures")
    ]
    for _ in range(2):
        report = publish_listed_views(*tables, topics, "crawl")
    reported_counts = report.agg(F.sum("jam_messages"), F.sum("alert_messages")).first()
    assert [topics.read(topic).count() for topic in TOPICS] == list(reported_counts)
    assert topics.read(*TOPICS).select(
        "partition_no", "offset_no"
    ).distinct().count() == sum(reported_counts)


def test_write_failure_fails_job(spark, awkward_dir, tmp_path):
    topics = FileTopics(spark, tmp_path)
    (tmp_path / "_drafts").write_text("a file where a folder is needed")
    with pytest.raises(Exception, match="_drafts"):
        publish_captures(read_table(spark, awkward_dir, "captures"), topics, "captures")
    assert topics.read(*TOPICS).isEmpty()
