"""Tests for message encoding, decoding and validation. Malformed messages are synthetic."""

import json
from datetime import UTC, datetime
from random import Random

import pytest

from tailback.messages import union_observations, as_text, decode, encode, validate
from tailback.plans import broker, stores
from tailback.schemas import ALERTS, JAMS, KINDS, MESSAGE_SCHEMA
from tests.awkward_data import INF, NAN, NOON, make_df, mutate_json
from tests.compare import assert_same_rows, connect, collect_rows


def log(spark, values, topic="jams"):
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    return make_df(
        spark,
        MESSAGE_SCHEMA,
        [(NOON, 0, offset, value, topic) for offset, value in enumerate(encoded)],
    )


def decoded(spark, values, *columns):
    return collect_rows(
        decode(log(spark, values), JAMS).orderBy("offset_no").select(*columns)
    )


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = {
        '{"idJam":123,"speedKmh":5}': ("123", 5.0),
        '{"idJam":123456789012345678901234567890123456789012}': (
            "123456789012345678901234567890123456789012",
            None,
        ),
        ' {"speedKmh":"5.5", "idJam":"a"}\n': ("a", None),
        '{"speedKmh":"NaN","idJam":"a"}': ("a", None),
        '{"speedKmh":{"idJam":"b"},"idJam":"a"}': ("a", None),
        '{"speedKmh":[1],"length":true,"idJam":"a"}': ("a", None),
        '{"idjam":"a","speedkmh":1,"origin":{"speedKmh":2}}': (None, None),
        '{"idJam":"\\u00e9\\"","speedKmh":-1e0}': ('é"', -1.0),
    }
    assert decoded(spark, cases, "idjam", "speedkmh") == list(cases.values())


def test_decodes_to_nulls_unless_value_is_single_json_object(spark):
    valid = '{"idJam":"a"}'
    values = [
        None,
        "",
        "ping",
        "null",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]}}",
    ]
    values += [
        "{'idJam':'a'}",
        '{"idJam":"a",}',
        '{"idJam":"a","speedKmh":NaN}',
        b'{"idJam":"a","commune":"\xff"}',
    ]
    assert decoded(spark, values, *JAMS.columns) == [(None,) * len(JAMS.columns)] * len(
        values
    )


def test_rejects_json_injection_into_parser_wrapper(spark):
    valid = '{"idJam":"a"}'
    suffixes = [
        '],"x":[1',
        f'],"items":[{valid}',
        ',"end of frame"',
        '],"complete":true}',
        ",{}",
        "]",
        ',{"x":[1',
    ]
    values = [valid + suffix for suffix in suffixes]
    assert decoded(spark, values, "idjam") == [(None,)] * len(values)
    assert collect_rows(validate(log(spark, values)).select("reason").distinct()) == [
        ("not_json",)
    ]


def test_decode_matches_python_json_parser_on_fuzzed_messages(spark):
    rng = Random(0)
    seed_messages = [
        '{"speedKmh":1.5,"x":[1,{"y":null}],"commune":"a\\nb","length":[2,{"z":3}],"idJam":"k"}',
        '{"idJam":"k","length":{"a":[true]},"commune":{"b":[1]},"speedKmh":"7"}',
    ]
    values = [mutate_json(rng, rng.choice(seed_messages)) for _ in range(6000)]

    def decode_with_python(text):
        try:
            record = json.loads(text)
        except ValueError:
            return None, None
        speed = record.get("speedKmh")
        return record.get("idJam"), (
            float(speed) if type(speed) in (int, float) else None
        )

    results = zip(values, decoded(spark, values, "idjam", "speedkmh"))
    assert [
        (text, actual) for text, actual in results if actual != decode_with_python(text)
    ] == []


def test_timestamps_without_offset_default_to_utc(spark):
    cases = {
        "2025-03-09T02:30:00.120Z": datetime(2025, 3, 9, 2, 30, 0, 120000, UTC),
        "2025-03-09T02:30:00.123456789": datetime(2025, 3, 9, 2, 30, 0, 123456, UTC),
        "2025-03-09T02:30:00-03:00": datetime(2025, 3, 9, 5, 30, tzinfo=UTC),
        "2025-03-09T02:30+0100": datetime(2025, 3, 9, 1, 30, tzinfo=UTC),
        "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
        "2025-03-09": datetime(2025, 3, 9, tzinfo=UTC),
        **dict.fromkeys(
            [
                "",
                "Invalid Date",
                "12:30:00",
                "2025",
                "2025-02-30T00:00:00Z",
                "2025-03-09T02:30:00Z\n",
            ]
        ),
    }
    values = [json.dumps({"timestamp": text}) for text in cases]
    assert [ts for (ts,) in decoded(spark, values, "timestamp")] == list(cases.values())


def test_encode_omits_null_and_non_finite_values(spark):
    jams = make_df(
        spark,
        JAMS.schema,
        [{"idjam": "1", "speedkmh": NAN, "length": INF, "timestamp": NOON}, {}],
    )
    alerts = make_df(
        spark,
        ALERTS.schema,
        [{"idalert": 'q"\\🚧', "timestamp": NOON.replace(microsecond=1999)}],
    )
    published = [
        (topic, json.loads(value))
        for topic, value in collect_rows(encode(union_observations(jams, alerts)))
    ]
    assert published == [
        ("jams", {"idJam": "1", "timestamp": "2025-03-10T12:00:00.000Z"}),
        ("jams", {}),
        ("alerts", {"idAlert": 'q"\\🚧', "timestamp": "2025-03-10T12:00:00.001Z"}),
    ]


@pytest.mark.parametrize(
    ("topic", "reasons"),
    [
        (
            "jams",
            [
                "empty",
                "empty",
                "not_json",
                "not_json",
                "not_object",
                "no_id",
                "bad_time",
                "bad_speed",
                None,
            ],
        ),
        (
            "alerts",
            [
                "empty",
                "empty",
                "not_json",
                "not_json",
                "not_object",
                "no_id",
                "bad_time",
                "no_type",
                None,
            ],
        ),
        ("other", ["unknown_topic"] * 9),
    ],
)
def test_validate_reports_first_failed_check(spark, topic, reasons):
    ids = {"idJam": 1, "idAlert": 1}
    timestamp = {"timestamp": "2025-03-10T12:00:00Z"}
    records = [
        {},
        ids,
        ids | timestamp | {"speedKmh": "3"},
        ids | timestamp | {"speedKmh": 3, "typeAlert": ""},
    ]
    validated = validate(
        log(spark, [None, "", " ", b"\xff", "null", *map(json.dumps, records)], topic)
    )
    assert [
        row.reason for row in validated.orderBy("offset_no").select("reason").collect()
    ] == reasons


def test_invalid_utf8_replacement_matches_python(spark):
    values = [b"", b" a\xff\xfe", b"\xe2\x82b", b"\xed\xa0\x80", "é🚧".encode()]
    texts = [row[-1] for row in collect_rows(as_text(log(spark, [*values, None])))]
    assert texts == [value.decode(errors="replace") for value in values] + [None]


def test_replay_returns_all_messages_from_both_topics(spark, tables_dir):
    query = "SELECT topic, partition_no, offset_no, value FROM topic_messages WHERE topic IN ('jams', 'alerts')"
    expected = [
        (*position, None if value is None else value.decode(errors="replace"))
        for *position, value in collect_rows(connect(tables_dir).sql(query))
    ]
    assert_same_rows(broker.topic_replay(spark, tables_dir), expected)


def test_republished_messages_match_archived_records(spark, tables_dir):
    expected = []
    for kind in KINDS:
        for *values, ts in collect_rows(
            connect(tables_dir).sql(f"FROM {kind.name}_archive")
        ):
            iso_ts = ts and ts.astimezone(UTC).isoformat(
                timespec="milliseconds"
            ).replace("+00:00", "Z")
            pairs = zip(
                [*(field.message_key for field in kind.fields), "timestamp"],
                [*values, iso_ts],
            )
            record = {
                key: value
                for key, value in pairs
                if value == value and value not in (None, INF, -INF)
            }
            expected.append(
                (
                    kind.topic,
                    values[0],
                    iso_ts,
                    ",".join(sorted(record)),
                    sorted(record.items()),
                )
            )
    published = collect_rows(stores.archive_republish(spark, tables_dir))
    assert_same_rows(
        [(*row, sorted(json.loads(value).items())) for *row, value in published],
        expected,
    )


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, data_dir, capsys):
    broker.jams_slow(spark, data_dir).filter(
        "idjam > '' AND timestamp IS NOT NULL"
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1 and "EqualTo(topic,jams)" in plan
