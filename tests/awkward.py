"""Small test tables full of edge cases. All data, including the malformed bytes, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from millrace.sources import tables

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

START_TIME = datetime(2022, 1, 1)
# Just before the hour that daylight saving time skips in the test session's time zone.
BEFORE_DST_CHANGE = datetime(2022, 3, 13, 1, 58)

MISSING = object()
INVALID_JSON_OBJECTS = [
    None,
    b"",
    b"null",
    b"[{}]",
    b'"text"',
    b'{"id": "a"',
    b"{} {}",
    b"\xff\xfe{}",
]
EDGE_CASE_NAMES = [
    "a",
    "A",
    "a ",
    "",
    "é",
    "e\u0301",
    'q"\\',
    "two\nlines",
    "😀",
    "\uffee",
]


def write_table(path: Path, table: tables.Table, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the table's schema, filling missing columns with null."""
    columns = (column.split(" ") for column in table.schema.split(", "))
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pa.Table.from_pylist(rows, schema), path)


def write_edge_case_tables(data_dir: Path, seed: int = 0, empty: bool = False) -> str:
    """Write every input table to a data directory and return its path."""
    generator = _TestDataGenerator(seed)
    rows_by_table = {
        tables.DOCUMENTS: [
            {"doc_id": n, "text": generator.rarely(generator.text())} for n in range(30)
        ],
        tables.POSTS: generator.topic(120, generator.post, timedelta(hours=5)),
        tables.COUNT_REQUESTS: generator.count_requests(),
        tables.PAGE_VIEWS: generator.topic(
            200, generator.page_view, timedelta(minutes=15)
        ),
        tables.QUAKE_MESSAGES: generator.topic(
            150, generator.quake_record, timedelta(hours=9)
        ),
        tables.STOCK_ORDERS: generator.topic(200, generator.order, timedelta(days=1)),
        tables.TOPIC_MESSAGES: generator.topic_messages(),
        tables.SUBJECT_SCHEMAS: _registry(),
        tables.QUAKE_POLLS: generator.quake_polls(),
        tables.BAR_POLLS: generator.bar_polls(),
        tables.PRICE_BARS: generator.price_bars(),
        tables.TELEMETRY: generator.telemetry(),
    }
    for table, rows in rows_by_table.items():
        write_table(data_dir / f"{table.name}.parquet", table, [] if empty else rows)
    return str(data_dir)


def _registry() -> list[dict]:
    string_type = {"type": "string"}
    name_fields = ["first_name", "last_name"]
    schemas = [
        (
            1,
            "users",
            1,
            {"required": name_fields[:1], "properties": {"first_name": string_type}},
        ),
        (
            7,
            "users",
            2,
            {"required": [], "properties": {"age": {"type": ["boolean", "array"]}}},
        ),
        (
            2**32 - 1,
            "users",
            2,
            {"required": name_fields, "properties": {"age": {"type": "integer"}}},
        ),
        (2, "numbers", 1, {"properties": {"value": {"type": ["number", "null"]}}}),
        (
            3,
            "page_views",
            1,
            {"required": ["id"], "properties": {"id": string_type, "user": {}}},
        ),
        (4, "unused", 1, {}),
    ]
    return [
        {
            "schema_id": schema_id,
            "subject": subject,
            "version_no": version,
            "json_schema": json.dumps(schema),
        }
        for schema_id, subject, version, schema in schemas
    ]


class _TestDataGenerator(random.Random):
    """Samples from small sets of values, so that ties and boundary values are common."""

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases or [None]) if self.random() < 0.08 else default

    def encoded(self, **members) -> bytes | None:
        text = json.dumps(self.present(**members), ensure_ascii=self.random() < 0.5)
        return self.rarely(text.encode(), *INVALID_JSON_OBJECTS)

    def present(self, **members) -> dict:
        return {name: value for name, value in members.items() if value is not MISSING}

    def topic(
        self, num_rows: int, make_message, time_step: timedelta, **extra_columns
    ) -> list[dict]:
        rows, offset = [], 2**32
        for _ in range(num_rows):
            key, value = make_message()
            new_row = {
                "partition_no": self.choice([0, 0, 1, 5]),
                "msg_time": START_TIME + time_step * self.randint(-12, 12),
                "msg_key": key,
                "msg_value": value,
            }
            offset += self.choice([1, 1, 1, 4])
            rows.append(
                {
                    **self.rarely(new_row, new_row, *rows),
                    "msg_offset": offset,
                    **extra_columns,
                }
            )
        return rows

    def text(self) -> str:
        tokens = [
            *EDGE_CASE_NAMES,
            "a",
            "a",
            "#",
            "#tag",
            "##",
            "x\u200by",
            "\ufeff",
            "\x00",
            "\ufffd",
        ]
        separators = [
            " ",
            "  ",
            "\t",
            "\r\n",
            "\x1c",
            "\x85",
            "\xa0",
            "\u2028",
            "\u3000",
        ]
        return "".join(
            self.choice(tokens) + self.choice(separators)
            for _ in range(self.randrange(9))
        )

    def post(self):
        return None, self.rarely(
            self.text().encode(), None, b"a \xc0\xaf", b"\xed\xa0\x80"
        )

    def count_requests(self) -> list[dict]:
        return [
            {
                "request_id": i * 2**31,
                "requested_at": START_TIME + timedelta(hours=5) * self.randint(-13, 12),
                "word": self.choice([*EDGE_CASE_NAMES, None, "unseen", *["a"] * 8]),
            }
            for i in range(80)
        ]

    def page_view(self):
        page = self.rarely(
            self.choice([*EDGE_CASE_NAMES, *["home"] * 8]), None, 404, MISSING
        )
        user = self.rarely(
            self.choice([*EDGE_CASE_NAMES, *["crawler"] * 5]), None, None, True, MISSING
        )
        return None, self.encoded(id=page, user=user, ID=self.rarely(MISSING, "other"))

    def quake_record(self):
        degrees = [
            0.0,
            -0.0,
            1e-05,
            35,
            35.5,
            35.5,
            0.1 + 0.2,
            1e16,
            999.0,
            None,
            MISSING,
        ]
        record = self.encoded(
            title=self.rarely(
                self.choice([*EDGE_CASE_NAMES, "M -0.0"]), None, 7, MISSING
            ),
            place="7",
            type="earthquake",
            mag=self.rarely(self.choice([1.5, 2]), None, "1.5", True),
            magType=self.rarely("ml", None, ["ml"]),
            time=self.rarely(1_640_995_200_000, None, 1.5, 2**63),
            latitude=self.rarely(self.choice(degrees), "35"),
            longitude=self.choice(degrees[:2] + degrees[-2:]),
        )
        return self.rarely(record, None, b""), record

    def order(self):
        key = self.choice([b"HOT", b"HOT", b"HOT", b"FLAT", b"hot", b"", None, b"\xff"])
        return key, self.rarely(
            self.choice([b"buy", b"sell"]), None, b"BUY", b"\xff", b"a\nb"
        )

    def user(self):
        record = self.encoded(
            first_name=self.rarely(self.choice(EDGE_CASE_NAMES), None, 1),
            last_name=self.rarely(self.choice(EDGE_CASE_NAMES), MISSING),
            age=self.choice([MISSING, MISSING, 30, 30.5, None, "30", False, [], {}]),
        )
        return self.choice([b"u", b"v", b"w", b"U", b"", None, b"\xff"]), self.rarely(
            record
        )

    def framed_user(self):
        key, record = self.user()
        header = b"\x00" + self.choice([1, 7, 2**32 - 1, 2, 99]).to_bytes(4)
        return key, self.rarely(header + (record or b""), None, header[:4], record)

    def number(self):
        values = [
            0,
            7,
            7,
            -3,
            2**63 - 1,
            -(2**63),
            2**63,
            2.5,
            "7",
            None,
            True,
            MISSING,
        ]
        return None, self.encoded(value=self.choice(values))

    def topic_messages(self) -> list[dict]:
        message_factories = {
            "greetings": self.post,
            "numbers": self.number,
            "users": self.user,
            "users_framed": self.framed_user,
            "007/a=b": self.post,
            "": self.post,
        }
        return [
            row
            for name, make_message in message_factories.items()
            for row in self.topic(70, make_message, timedelta(seconds=30), topic=name)
        ]

    def body(self, payload: dict) -> dict:
        text = json.dumps(payload)
        malformed_bodies = [
            None,
            text[:-1],
            text + "]",
            "<html>",
            "[]",
            '{"features": {}, "bars": []}',
        ]
        return {
            "http_status": self.rarely(200, None, 503),
            "body": self.rarely(text, *malformed_bodies),
        }

    def feature(self):
        longitude, latitude = self.choice(
            [(179.96, 10), (-180, 10), (30, 89.97), (-0.0, -0.0)]
        )
        position = [
            longitude,
            latitude + self.choice([0, 0.03, -0.06, -0.14]),
            self.randint(0, 90),
        ]
        properties = self.present(
            title=self.rarely(self.choice(EDGE_CASE_NAMES), 5, MISSING),
            place=self.rarely(self.choice(EDGE_CASE_NAMES)),
            type=self.rarely("earthquake", "quarry blast"),
            mag=self.rarely(self.randint(1, 6) / 2, None, "2"),
            magType=self.rarely("ml", {}),
            time=self.rarely(
                1_640_995_200_000 + 3_600_000 * self.choice([-1, 0, 1, 3, 144, 145])
            ),
            updated=self.rarely(self.randint(1, 3), None, 2.5),
            alert=self.choice(["orange", "orange", "red", "Orange", None]),
            cdi=self.choice([None, 2, 3.5, 6.1]),
            tsunami=self.rarely(self.randint(0, 1), True),
        )
        coordinates = self.rarely(position, position[:2], [], ["1", 2], [181, 0, 0], 5)
        feature = self.present(
            id=self.rarely(f"e{self.randrange(70)}", None, 12, "", MISSING),
            properties=self.rarely(properties, None, []),
            geometry=self.rarely({"coordinates": coordinates}, None, "point"),
        )
        return self.rarely(feature, feature, None, 7, [])

    def quake_polls(self) -> list[dict]:
        return [
            {
                "poll_id": i * 2**30,
                "poller_id": self.choice([1, 1, 1, 2]),
                "host_time": BEFORE_DST_CHANGE + timedelta(seconds=i * 2.5),
                "host_zone": self.choice(
                    [None, "UTC", "Asia/Kathmandu", "Mars/Olympus", ""]
                ),
                "lookback_s": self.choice([5, 5, 2, 0, None, -5, 20]),
                **self.body(
                    {"features": [self.feature() for _ in range(self.randrange(5))]}
                ),
            }
            for i in range(100)
        ]

    def polled_bar(self, polled_at: datetime):
        time = polled_at.replace(microsecond=0) - timedelta(
            seconds=self.rarely(0, 2, 60, 70, 80)
        )
        local_time = time - timedelta(hours=5)
        timestamp_strings = [
            f"{time:%FT%T}Z",
            f"{time:%FT%T}.000Z",
            f"{local_time:%FT%T}-05:00",
        ]
        bar = self.present(
            t=self.rarely(
                self.choice(timestamp_strings),
                "",
                f"{time:%FT%T}",
                "2022-02-30T00:00:00Z",
                5,
            ),
            **{name: self.randint(100, 103) / 10 for name in "ohlc"},
            v=self.rarely(self.randrange(9), None, "7", MISSING),
        )
        return self.rarely(bar, bar, bar, None, 3)

    def bar_polls(self) -> list[dict]:
        rows = []
        for i in range(260):
            polled_at = BEFORE_DST_CHANGE + timedelta(seconds=i * 0.7501)
            bars = {
                symbol: self.polled_bar(polled_at)
                for symbol in ["HOT", self.choice("AB")]
            }
            rows.append(
                {
                    "poll_id": i * 2**30,
                    "poller_id": self.randrange(2),
                    "polled_at": polled_at,
                    "watchlist": self.choice(
                        [["HOT", "HOT", "A"], ["hot", None, "B", "TYPO"], []]
                    ),
                    **self.body({"bars": self.rarely(bars, {})}),
                }
            )
        return rows

    def price_bars(self) -> list[dict]:
        rows = []
        invalid_values = (None, math.nan, math.inf, 0.0, -1.0)
        for symbol, num_days, spread in [
            ("HOT", 420, 40),
            ("FLAT", 90, 1),
            ("NEW", 5, 9),
            ("", 30, 9),
        ]:
            for day in [
                *range(num_days),
                *self.choices(range(num_days), k=num_days // 8),
            ]:
                price = (
                    (100 + self.randint(0, spread)) / 10 * (4 if 380 < day < 400 else 1)
                )
                rows.append(
                    {
                        "bar_id": len(rows) * 2**30,
                        "symbol": symbol,
                        "bar_time": datetime(2021, 3, 1, 2, 30) + timedelta(days=day),
                        "open_price": self.rarely(price + 0.05, *invalid_values),
                        "high_price": self.rarely(price + 1, *invalid_values),
                        "low_price": self.rarely(price - 1, *invalid_values),
                        "close_price": self.rarely(price, *invalid_values),
                        "volume": self.rarely(100.0, *invalid_values),
                        "loaded_at": START_TIME,
                    }
                )
        return rows + self.choices(rows, k=30)

    def telemetry(self) -> list[dict]:
        kinds = (
            "message_in message_out tp_commit tp_end_offset " * 5
            + "event_in event_out table_get table_set table_del send_initiated send_completed "
            "send_error commit_completed assignment_completed assignment_error rebalance_start "
            "rebalance_return rebalance_end count web_request_end customer_hit heartbeat"
        ).split()
        stream_names = [
            "Stream: Topic: Posts",
            "Stream:<topic:\x0bposts>",
            "xStream:É_",
            "Stream:",
        ]
        rows = []
        for i in range(900):
            time_offset = timedelta(minutes=9.5 + i // 100 % 3) * (i // 100)
            rows.append(
                {
                    "seq": (i - 5) * 2**30,
                    "ts": BEFORE_DST_CHANGE
                    + time_offset
                    + timedelta(seconds=30 * self.randrange(4)),
                    "worker_id": self.choice([7, 7, 7, 1, 2 if i < 400 else 7]),
                    "kind": self.choice(kinds),
                    "topic": self.rarely(self.choice(["t", 'q"\\']), None, ""),
                    "partition_no": self.rarely(self.randrange(2)),
                    "msg_offset": self.rarely(2**33 + self.randrange(2)),
                    "item_name": self.rarely(
                        self.choice([*EDGE_CASE_NAMES, *stream_names])
                    ),
                    "n": self.choice([None, 1, -4, 2**55 + 1]),
                    "status_code": self.rarely(self.choice([200, 500])),
                    "duration_ms": self.choice(
                        [0.005, 1.0, 10.5, -1.0, None, math.nan, math.inf]
                    ),
                }
            )
        return rows + self.choices(rows, k=150)
