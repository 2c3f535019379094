"""Small edge-case tables covering ties, boundary values, nulls and malformed text.

All data here, including the corrupted JSON and CSV, is synthetic.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import cycle
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.schemas import ALERTS, JAMS, TABLE_SCHEMAS, RecordKind

NOON = datetime(2025, 3, 10, 12, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")

COUNTRIES = ["XA"] * 8 + ["XB", "xa", None]
COMMUNES = ["Alto"] * 8 + ['Ba"jo\\', "", None]
STREETS = ["Río"] * 6 + [
    "Rio",
    "RÍO",
    "Río",
    " Río ",
    "Ríos",
    "Sur",
    "Sur",
    "Sol",
    "🚧",
    "￮",
    " ",
    "",
    None,
]
SPEEDS = [0.0, 1.5, 4.0, 5.0, 7.25, 11.0, 12.5, 15.0, 19.99] * 2 + [
    20.0,
    35.0,
    100.0,
    290.0,
    -1.0,
    None,
]
LENGTHS = [80.0, 250.5, 900.0, 48000.5] * 3 + [0.0, -3.0, None]
ALERT_TYPES = [
    "ACCIDENT",
    "ACCIDENT",
    "accident",
    "JAM",
    "jam",
    "HAZARD",
    " POLICE ",
    "road_closed",
    "",
    " ",
    None,
]
JSON_SCALARS = ["null", "0", "false", '""', "7", "true"]
MALFORMED_JSON = [
    None,
    "",
    " ",
    *JSON_SCALARS,
    "[]",
    "{}",
    "<html>",
    '{"jams":[',
    "{} x",
    "{'a':1}",
]


def at(minutes: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, microseconds=micros)


def make_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples, or from dicts that may omit columns."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as a directory of two Parquet part files."""
    for name, schema in TABLE_SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::2], to_arrow_schema(schema)
            )
            pq.write_table(
                arrow_table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def mutate_json(rng: Random, json_text: str) -> str:
    """Return the text with one or two characters randomly deleted, inserted or replaced."""
    chars = list(json_text)
    for _ in range(rng.randint(1, 2)):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choice(
            ["", *'{}[]",:\\ 0e-x\t']
        )
    return "".join(chars)


def serialize_message(kind: RecordKind, row: dict) -> str:
    fields = {
        field.message_key: row[field.column]
        for field in kind.fields
        if row.get(field.column) is not None
    }
    timestamp_field = (
        {"timestamp": row["timestamp"].isoformat()} if row.get("timestamp") else {}
    )
    return json.dumps(fields | timestamp_field)


def message(kind: RecordKind, offset: int, arrived_at: datetime, **row) -> dict:
    metadata = {
        "topic": kind.topic,
        "partition_no": offset % 3,
        "offset_no": offset,
        "arrived_at": arrived_at,
    }
    return metadata | {"value": serialize_message(kind, row).encode()}


def random_observation(
    rng: Random, kind: RecordKind, event_time: datetime | None
) -> dict:
    choices = {
        kind.id_column: [f"{event_time.day if event_time else 0}{i}" for i in range(9)]
        + ["1", "1", "2", "", None],
        "country": COUNTRIES,
        "commune": COMMUNES,
        "streetname": STREETS,
        "streetend": STREETS,
        "speedkmh": SPEEDS * 3 + [NAN, INF, -INF],
        "length": LENGTHS * 3 + [NAN, INF],
        "typealert": ALERT_TYPES,
    }
    return {
        field.column: rng.choice(choices[field.column]) for field in kind.fields
    } | {"timestamp": event_time}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = {}
    for kind, n_rows in ((JAMS, 1500), (ALERTS, 700)):
        rows = [
            random_observation(rng, kind, _random_timestamp(rng)) for _ in range(n_rows)
        ]
        rows += rng.sample(rows, n_rows // 10) + [dict.fromkeys(kind.columns)] * 2
        candidates = rows + [
            random_observation(rng, kind, at(60 * 24 * day)) for day in range(-3, 25)
        ]
        rows_by_id = {row[kind.id_column]: row for row in rng.sample(candidates, 150)}
        tables[f"{kind.name}_archive"] = rows
        tables[f"{kind.name}_store"] = [
            row for key, row in rows_by_id.items() if key is not None
        ]
    return tables | {
        "topic_messages": _generate_messages(rng, tables),
        "captures": _generate_captures(rng),
        "view_lists": _generate_view_lists(),
        "index_requests": _generate_index_requests(rng),
    }


def _random_timestamp(rng: Random) -> datetime | None:
    """Return a random timestamp, usually within a microsecond of a window, hour or day boundary."""
    if rng.random() < 0.03:
        return None
    day = rng.choice([0, 1, 2, 3, 5, 8, 8, 8, 9, 13, 14, 15])
    minute = rng.choice([0, 0, 0, 30, 720]) + rng.randrange(-25, 25, 5)
    return at(day * 24 * 60 + minute, rng.choice([0, 0, 0, 1, -1, 1500, 61_000_000]))


def _generate_messages(rng: Random, tables: dict[str, list[dict]]) -> list[dict]:
    messages, offset = [], 2**31 - 500
    for _ in range(1500):
        kind = rng.choice([JAMS, JAMS, ALERTS])
        arrival = at(
            rng.choice([16.5, 17, 20, 21, 22]) * 24 * 60 + rng.randrange(-30, 30, 5)
        )
        delay = rng.choice(
            [0, 0, 0, 5, -5] if arrival >= at(21 * 24 * 60) else [0, 0, 5, 15, 20, 2000]
        )
        event_time = arrival - timedelta(
            minutes=delay, microseconds=rng.choice([0, 0, 1, -1])
        )
        event_time = rng.choices(
            [event_time, None, datetime(1970, 1, 1, tzinfo=UTC)],
            [95, 3, 2 * (arrival < at(17 * 1440))],
        )[0]
        archived = rng.choice(tables[f"{kind.name}_archive"])
        row = (
            archived
            if arrival < at(17 * 24 * 60) and rng.random() < 0.2
            else random_observation(rng, kind, event_time)
        )
        for _ in range(rng.choice([1] * 9 + [3])):
            offset += rng.choice([1, 3, 3, 3, 300_000])
            record = message(
                kind,
                offset,
                arrival + timedelta(microseconds=rng.choice([0, 0, 1700])),
                **row,
            )
            if rng.random() < 0.06:
                malformed = rng.choice(
                    [
                        *MALFORMED_JSON,
                        '{"idJam":5,"speedKmh":"3","length":1,"timestamp":"never"}',
                    ]
                )
                record["value"] = rng.choice(
                    [
                        None if malformed is None else malformed.encode(),
                        b'{"idJam":"\xff"}',
                    ]
                )
            messages.append(record | ({"topic": "Jams"} if rng.random() < 0.01 else {}))
    return messages


def _generate_geometries() -> list[dict]:
    points = [
        {"x": x, "y": y}
        for x, y in [
            (0, 0),
            (-0.001, 0.001),
            (180, 85),
            (-180, 85),
            (10.5, 89),
            ("1", 2),
        ]
    ]
    points += [None, {"x": 1}, 7]
    geometries = [
        {"path": points[start : start + 3], "spot": point}
        for start, point in enumerate(points)
    ]
    return [*geometries, {}, {"path": points[0], "spot": points}]


def _generate_captures(rng: Random) -> list[dict]:
    geometries = cycle(_generate_geometries())

    def generate_records(kind: RecordKind) -> object:
        rows = [
            random_observation(rng, kind, NOON + timedelta(days=rng.randrange(9)))
            for _ in range(4)
        ]
        records = [
            {field.feed_key: row[field.column] for field in kind.fields}
            | next(geometries)
            for row in rows
        ]
        malformed = [
            None,
            7,
            '{"id":1}',
            [{"id": 1}],
            {},
            {"id": 1, "speedKMH": "4", "length": True, "Id": {"id": []}},
        ]
        return rng.choices(
            [rng.choices(records * 3 + malformed, k=rng.randrange(6)), records[0]],
            [9, 1],
        )[0]

    rows = []
    for visit_id in range(200):
        start = at(rng.randrange(0, 180, 20), rng.choice([0, -1]))
        page_url = f"https://map.example/{rng.randrange(25)}"
        visit_fields = {
            "visit_id": visit_id,
            "page_url": page_url,
            "listen_start": start,
        }
        for seq in rng.sample([None, 0, 1, 2, 3], rng.randrange(5)) or ["silent"]:
            body = json.dumps(
                {
                    kind.topic: generate_records(kind)
                    for kind in (JAMS, ALERTS)
                    if rng.random() < 0.9
                }
            )
            response = {
                "response_seq": seq,
                "response_ts": start
                + timedelta(
                    microseconds=rng.choice([-1, 0, 1999, 5e6, 5e6, 1e7 - 1, 1e7])
                ),
                "url": rng.choice(
                    ["https://map.example/api/georss?z=1"] * 6
                    + ["https://x/API/GEORSS", None]
                ),
                "body": body if rng.random() < 0.8 else rng.choice(MALFORMED_JSON),
            }
            row = (
                visit_fields
                | {"city": rng.choice(["Norte"] * 5 + [None])}
                | ({} if seq == "silent" else response)
            )
            rows += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_view_lists() -> list[dict]:
    csv_texts = [
        "url,city\n" + "\n".join(f"https://map.example/{i},Norte" for i in range(12)),
        'note,city,url\r\n"a,\r\n""b""","Sur, ""x""", https://map.example/13 \r\n\r\n,\t ,https://map.example/1\r\n',
        'city,url\nonly\n,https://map.example/14\nSur,""\nSur,https://map.example/unvisited,extra\n',
        "URL,CITY\nhttps://map.example/15,Norte\n",
        "url,city",
        "",
        None,
    ]
    return [
        {"file_id": i, "file_name": f"{i}.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]


def _generate_index_requests(rng: Random) -> list[dict]:
    return [
        {
            "request_id": request_id,
            "index_name": rng.choice(["jams", "Jams", ""]),
            "doc_id": rng.choice(["a", "a", "b", "", None]),
            "body": rng.choice(
                [json.dumps({"n": request_id, "timestamp": [request_id]})] * 20
                + MALFORMED_JSON
            ),
            "sent_at": at(rng.randrange(4)),
        }
        for request_id in range(200)
    ]
