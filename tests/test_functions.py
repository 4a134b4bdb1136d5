"""Test that column expressions match the equivalent plain Python behavior."""

import json
import math
import random
import struct
import sys
from datetime import datetime, timedelta
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from millrace.functions import geo, numbers, strict_json, text, times
from millrace.functions.zones import local_to_utc
from millrace.market.feed import polled_bars
from millrace.operators.records import JsonField, JsonRecordSchema
from millrace.quakes.feed import flatten, parse_responses
from millrace.telemetry.callbacks import stream_label
from tests.compare import collect_rows

large_example_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, values, data_type, expression):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_words_matches_str_split_for_all_unicode_characters(spark):
    characters = (
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    )
    input_text = "a".join(characters)
    assert evaluate(spark, [input_text], "string", text.words(col("x"))) == [
        input_text.split()
    ]


def test_invalid_utf8_is_null_and_valid_is_unchanged(spark):
    # The first three are invalid UTF-8: a truncated sequence, an overlong encoding and a surrogate.
    raw = [b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80", "\ufeff\ufffd\x00".encode(), b""]
    decoded = evaluate(spark, raw, "binary", text.decode_utf8(col("x")))
    assert decoded == [None, None, None, "\ufeff\ufffd\x00", ""]


def test_escape_newlines_distinguishes_newline_from_literal_backslash(spark):
    lines = evaluate(
        spark, ["a\nb\r", "a\\nb"], "string", text.escape_newlines(col("x"))
    )
    assert lines == ["a\\nb\\r", "a\\\\nb"]


def test_stream_label(spark):
    names = ["Stream: Topic: Posts", "Stream:Stream:", "team"]
    assert evaluate(spark, names, "string", stream_label(col("x"))) == [
        "stream.topic_posts.events",
        "stream.stream.events",
        "stream.team.events",
    ]


def test_location_keys_use_shortest_repr_and_round_trip(spark):
    rng = random.Random(0)
    doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(300)]
    values = [
        0.0,
        -0.0,
        35.0,
        0.0004,
        1e-05,
        1e16,
        2e23,
        5e-324,
        *filter(math.isfinite, doubles),
    ]
    key = geo.location_key(col("x"), lit(None).cast("double"))
    result_col = F.struct(key, *geo.split_location_key(key).values())
    results = evaluate(spark, values, "double", result_col)
    for value, (key_text, latitude, longitude) in zip(values, results):
        assert (key_text, repr(latitude), longitude) == (
            f"{value!r},None",
            repr(value),
            None,
        )


def test_floor_div_is_exact_at_int64_bounds(spark):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    assert evaluate(spark, values, "long", numbers.floor_div(col("x"), 7)) == [
        value // 7 for value in values
    ]


def test_time_functions_ignore_session_time_zone(spark):
    denver_dst_gap_time = datetime(2022, 3, 13, 2, 30, 7, 900_001)
    x = col("x")
    result_col = F.struct(
        times.format_timestamp_seconds(x),
        times.window_start(x, timedelta(minutes=20)),
        times.from_epoch_micros(
            times.interval_to_micros(x - times.timestamp_literal(times.EPOCH))
        ),
        times.interval_to_millis(
            times.timestamp_literal(datetime(2022, 3, 13, 2, 30, 7)) - x
        ),
    )
    assert evaluate(spark, [denver_dst_gap_time], "timestamp_ntz", result_col) == [
        ("2022-03-13T02:30:07", datetime(2022, 3, 13, 2, 20), denver_dst_gap_time, -901)
    ]


def test_parse_rfc3339(spark):
    expected = {
        "2022-01-01T00:00:05Z": datetime(2022, 1, 1, 0, 0, 5),
        "2022-01-01t00:00:05.25z": datetime(2022, 1, 1, 0, 0, 5, 250_000),
        "2022-01-01T00:00:00-05:30": datetime(2022, 1, 1, 5, 30),
        "2022-01-01T00:00:00+23:00": datetime(2021, 12, 31, 1),
        "2022-01-01T00:00:00+24:00": None,
        "2022-02-30T00:00:00Z": None,
        "2022-01-01T00:00:00": None,
        "2022-01-01T00:00:00Z\n": None,
        "": None,
    }
    parsed = evaluate(spark, expected, "string", times.parse_rfc3339(col("x")))
    assert parsed == list(expected.values())


def test_local_to_utc_returns_null_for_unknown_time_zones(spark):
    zones = ["Asia/Shanghai", "+05:45", "EST", "Mars/Olympus", "+19:00", "", None]
    utc_col = local_to_utc(times.timestamp_literal(datetime(2022, 1, 1, 8)), "x")
    assert evaluate(spark, zones, "string", utc_col) == [
        datetime(2022, 1, 1),
        datetime(2022, 1, 1, 2, 15),
        datetime(2022, 1, 1, 13),
        *[None] * 4,
    ]


# Synthetic inputs that are deliberately malformed or are not a single JSON object.
INVALID_JSON_OBJECTS = [
    *[
        "",
        " ",
        "null",
        "7",
        '"{}"',
        "[]",
        "[{}]",
        "{",
        '{"n":1',
        '{"n":1,}',
        "{n:1}",
        "{'n':1}",
    ],
    *[
        '{"n":NaN}',
        '{"n":01}',
        '{"n":+1}',
        '{"n":1.}',
        '{"x":"\\q"}',
        '{"x":"\n"}',
        "\ufeff{}",
    ],
    *["{}x", "{}{}", "{},{}", "{}]", "{}]}", '{}],"y":[{}', "{}/**/", None],
]


@pytest.mark.parametrize(
    "parse",
    [strict_json.parse_object, partial(strict_json.parse_typed, members="n: double")],
    ids=["variant", "typed"],
)
def test_strict_json_accepts_only_single_valid_object(spark, parse):
    texts = [*INVALID_JSON_OBJECTS, " {\t}\r\n", '{"n":"x","N":[{}]}']
    parsed_flags = evaluate(spark, texts, "string", expr(parse("x")).isNotNull())
    assert [item for item, is_parsed in zip(texts, parsed_flags) if is_parsed] == texts[
        -2:
    ]


def test_parse_typed_preserves_negative_zero_without_altering_strings(spark):
    document = r'{"s":"-0.0 \" -0.0","n":[-0.0,-0.00,-0.05,-0.0e1,0.0,"-0.0"]}'
    parsed_expr = strict_json.parse_typed("x", "s: variant, n: array<double>")
    result_col = expr(
        f"struct({strict_json.as_string(parsed_expr + '.s')}, {parsed_expr}.n)"
    )
    [(string, doubles)] = evaluate(spark, [document], "string", result_col)
    assert (string, repr(doubles)) == (
        '-0.0 " -0.0',
        "[-0.0, -0.0, -0.05, -0.0, 0.0, None]",
    )


json_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**64), 2**64),
    st.floats(-1e18, 1e18),
    st.text(),
    st.sampled_from(
        ["7", "true", 7.0, 2**63 - 1, 2**63, -(2**63), 1e300, [], [1], {}, {"a": 1}]
    ),
)


@large_example_settings
@given(values=st.lists(json_values, min_size=60, max_size=60))
def test_json_readers_do_not_coerce_types(spark, values):
    def expected_row(value):
        is_number = type(value) in (int, float)
        is_integer = is_number and value == int(value) and -(2**63) <= value < 2**63
        number = float(value) if is_number else None
        integer = int(value) if is_integer else None
        return (
            value if isinstance(value, str) else None,
            number,
            integer,
            number,
            integer,
        )

    field_expr = strict_json.parse_object("x") + ".v"
    readers = [strict_json.as_string, strict_json.as_number, strict_json.as_integer]
    typed_exprs = [
        strict_json.parse_typed("x", f"v: {dtype}") + ".v"
        for dtype in ("double", "bigint")
    ]
    result_col = F.struct(
        *map(expr, [*(read(field_expr) for read in readers), *typed_exprs])
    )
    documents = [json.dumps({"v": value}) for value in values]
    assert evaluate(spark, documents, "string", result_col) == list(
        map(expected_row, values)
    )


def test_all_parsers_use_last_value_for_duplicate_json_keys(spark):
    values = ['{"id":"a","user":null,"x":1,"x":2}', '{"id":7,"user":null,"id":"a"}']
    messages_df = spark.createDataFrame(
        [(value.encode(),) for value in values], "msg_value binary"
    )
    view_schema = JsonRecordSchema(
        page=JsonField("id", "string"), user=JsonField("user", "string")
    )
    assert (
        collect_rows(view_schema.decode(messages_df).select("verdict", "page"))
        == [("ok", "a")] * 2
    )

    def make_polls_df(*bodies):
        schema = "poll_id long, watchlist array<string>, http_status int, body string"
        return spark.createDataFrame([(1, [], 200, body) for body in bodies], schema)

    feed_template = '{"x":1,"x":2,"features":[{"properties":{"mag":%s,"mag":%s}}]}'
    bodies = [
        feed_template % magnitudes for magnitudes in [(1, 2), ('"1"', 2), (1, '"2"')]
    ]
    responses_df = parse_responses(make_polls_df(*bodies), ["mag"])
    assert collect_rows(flatten(responses_df).select("mag")) == [
        (2.0,),
        (2.0,),
        (None,),
    ]

    bar_template = '{"t":"2022-01-01T00:00:00Z","o":1,"h":1,"l":1,"c":%d,"v":1}'
    bars_df = polled_bars(
        make_polls_df(f'{{"bars":{{"X":{bar_template % 1},"X":{bar_template % 2}}}}}')
    )
    assert collect_rows(bars_df.select("symbol", "close_price", "verdict")) == [
        ("X", 2.0, "ok")
    ]
