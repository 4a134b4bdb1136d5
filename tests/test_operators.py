"""Test the generic operators against brute-force results, including their large-scale plans."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, lag, lit

from millrace.operators import frequent, joins, ordered
from millrace.operators.graphs import connected_components, page_rank
from millrace.operators.ordered import RangeBuckets
from millrace.operators.records import JsonField, JsonRecordSchema
from millrace.operators.user_code import FoldSpec, flat_map, fold_by_key
from millrace.session import configured, materialize_measured
from tests.compare import assert_same_rows, exact_page_rank, collect_rows


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, place, value) rows with a hot key in half of them, plus null keys and values."""
    rng = random.Random(0)
    keys = ["hot"] * 6 + [None, None, "", "b", "c", "d"]
    return [(rng.choice(keys), i**3, rng.choice([None, -2, 1, 3])) for i in range(400)]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key string, place long, value int")


def expected_running_values(rows, reverse=False):
    """Yield each row with its key's values up to and including that row."""
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]), reverse=reverse)
    for _, group in groupby(sorted_rows, lambda row: row[0]):
        values = []
        for row in group:
            values.append(row[2])
            yield row, list(values)


def present(values):
    return [value for value in values if value is not None]


def test_hot_key_is_split_into_small_buckets(skewed, sliced):
    buckets = RangeBuckets.fit(skewed, ["key"], ["place"])
    bucket_sizes = (
        buckets.numbered(skewed)
        .filter("key = 'hot'")
        .groupBy(ordered.BUCKET_COL)
        .count()
    )
    assert max(count for _, count in collect_rows(bucket_sizes)) < 400 / 8


def test_rows_with_identical_timestamps_are_split_into_buckets(spark, sliced):
    df = spark.range(400).selectExpr(
        "TIMESTAMP_NTZ '2022-01-01 00:00:00.123456' AS time", "id"
    )
    bucketed_df = RangeBuckets.fit(df, [], ["time", "id"]).numbered(df)
    assert (
        max(
            count
            for _, count in collect_rows(
                bucketed_df.groupBy(ordered.BUCKET_COL).count()
            )
        )
        < 400 / 8
    )


def test_small_tables_are_not_bucketed(skewed):
    assert not RangeBuckets.fit(skewed, ["key"], ["place"]).is_split


@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates(skewed, skewed_rows, sliced, reverse):
    value = col("value")
    result = RangeBuckets.fit(skewed, ["key"], ["place"]).running(
        skewed,
        reverse=reverse,
        number=ordered.running_count(),
        total=ordered.running_sum(value),
        peak_before=ordered.running_max(value).before(),
        previous=ordered.last_seen(value).before(),
        size=ordered.running_count().overall(),
    )
    expected = []
    key_counts = Counter(key for key, *_ in skewed_rows)
    for row, values in expected_running_values(skewed_rows, reverse):
        total = sum(present(values)) if present(values) else None
        preceding = present(values[:-1])
        peak = max(preceding, default=None)
        previous = [None, *preceding][-1]
        expected.append((*row, len(values), total, peak, previous, key_counts[row[0]]))
    assert_same_rows(result, expected)


@pytest.mark.parametrize("history", [1, 5, 40])
def test_trailing_windows_span_multiple_buckets(skewed, skewed_rows, sliced, history):
    def add_trailing_values(df, window):
        frame = window.rowsBetween(-history, 0)
        return df.withColumn("seen", collect_list("value").over(frame))

    result = RangeBuckets.fit(skewed, ["key"], ["place"]).trailing(
        skewed, history, add_trailing_values
    )
    expected = [
        (*row, present(values[-history - 1 :]))
        for row, values in expected_running_values(skewed_rows)
    ]
    assert_same_rows(result, expected)


def test_trailing_windows_use_only_latest_revision(skewed, skewed_rows, sliced):
    def add_previous_value(df, window):
        return df.withColumn("before", lag("value").over(window))

    current_df = skewed.withColumn("revision", lit(2))
    outdated_df = skewed.withColumns({"value": lit(99), "revision": lit(1)})
    df = current_df.union(outdated_df).union(current_df)
    result = RangeBuckets.fit(df, ["key"], ["place"]).trailing(
        df, 1, add_previous_value, "revision"
    )
    expected = [
        (*row, 2, [None, *values][-2])
        for row, values in expected_running_values(skewed_rows)
    ]
    assert_same_rows(result, expected)


def test_salted_lookup_join_matches_left_join(spark, skewed, sliced):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("b", 2), ("unasked", 3)], "key string, found int"
    )
    expected = collect_rows(skewed.join(lookup_df, "key", "left"))
    assert_same_rows(
        joins.salted_lookup_join(skewed, lookup_df, ["key"], "place"), expected
    )


def test_salting_adds_one_copy_per_bucket_boundary(spark, sliced):
    df = spark.range(4_000).selectExpr("id % 8 AS key", "id")
    buckets = RangeBuckets.fit(df, ["key"], ["id"])
    [(num_copies,)] = collect_rows(
        spark.range(20).toDF("key").agg(F.sum(buckets.slice_count()))
    )
    assert len(set(buckets.cut_hashes)) == 8 and num_copies == 20 + len(buckets.cuts)


@pytest.mark.parametrize("broadcast_bytes", [0, 1_000])
def test_forward_fill(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    changes = [("a", 1, "x"), ("a", 900, "y"), ("b", 5, None)]
    df = spark.createDataFrame(changes, "key string, mark int, value string")
    expected = [*changes, ("a", 5, "x"), ("b", 900, None)]
    assert_same_rows(joins.forward_fill(df, ["key"], "mark"), expected)


def test_connected_components_on_long_chain_star_and_pair(spark):
    edges = [(n, n + 1) for n in range(120)] + [(200, n) for n in range(201, 240)]
    edges += [(301, 300), (300, 301), (300, 300)]
    labels = connected_components(spark.createDataFrame(edges, "a int, b int"))
    component_stats = labels.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        component_stats, [(0, 0, 120, 121), (200, 200, 239, 40), (300, 300, 301, 2)]
    )


def test_connected_components_match_label_propagation_on_random_graph(spark):
    rng = random.Random(1)
    edges = [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(260)]
    min_labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    for a, b in [edge for edge in edges if edge[0] != edge[1]] * len(min_labels):
        min_labels[a] = min_labels[b] = min(min_labels[a], min_labels[b])
    labels = connected_components(spark.createDataFrame(edges, "a string, b string"))
    assert_same_rows(labels, min_labels.items())


def test_connected_components_size_estimates_stay_bounded_across_iterations(
    spark, capsys
):
    chain = spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    labels = connected_components(chain)
    assert_same_rows(labels, [(node, 0) for node in range(13)])
    labels.explain("cost")
    estimates = re.findall(r"sizeInBytes=(\S+)", capsys.readouterr().out)
    # Spark uses scientific notation only for sizes too large for any byte unit.
    assert estimates and not [size for size in estimates if "E+" in size]


def test_page_rank_meets_tolerance_on_slowly_mixing_graph(spark):
    edges = [
        (0, 1, 3),
        (1, 0, 1),
        (2, 0, 1),
        (2, 3, 2),
        (4, 5, 1),
        (5, 4, 9),
        (5, 3, 1),
    ]
    scores = page_rank(
        spark.range(7).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
    )
    assert dict(collect_rows(scores)) == pytest.approx(
        exact_page_rank(range(7), edges), rel=1e-3
    )


def test_page_rank_shuffles_only_scores_above_broadcast_threshold(
    spark, sliced, monkeypatch, capsys
):
    def explain_and_materialize(df, **aggregates):
        if "change" in aggregates:
            df.explain()
        return materialize_measured(df, **aggregates)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        "millrace.operators.graphs.materialize_measured", explain_and_materialize
    )
    edges = [(0, n, n) for n in range(1, 30)] + [(n, n // 2, 1) for n in range(1, 30)]
    edges_df = spark.createDataFrame(edges, "source long, target long, weight long")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        scores = dict(
            collect_rows(page_rank(spark.range(30).toDF("node"), edges_df, damping=0.3))
        )
    assert scores == pytest.approx(exact_page_rank(range(30), edges, 0.3), rel=1e-3)
    plans = capsys.readouterr().out
    source_shuffles = re.findall(
        r"Exchange hashpartitioning\(source.*ENSURE_REQUIREMENTS", plans
    )
    assert len(source_shuffles) == plans.count("== Physical Plan ==") > 1


def test_frequent_items_error_bound_holds_for_adversarial_order(spark):
    batches = [
        [[f"noise{batch}-{n}"] * 3 for n in range(30)] + [["steady"] * 12, [], None]
        for batch in range(4)
    ]
    summary = spark.createDataFrame([], frequent.SUMMARY_SCHEMA)
    num_counters = 20
    for batch in batches:
        batch_df = spark.createDataFrame(
            [(items,) for items in batch], "items array<string>"
        )
        summary_rows = frequent.update_summary(
            summary, batch_df, col("items"), num_counters
        ).collect()
        assert len(summary_rows) <= num_counters + 1
        summary = spark.createDataFrame(summary_rows, frequent.SUMMARY_SCHEMA)
    exact_counts = Counter(
        item for batch in batches for items in batch for item in items or []
    )
    [(item, estimate, total)] = collect_rows(
        frequent.frequent_items(summary, 0.11, num_counters)
    )
    assert (item, total) == ("steady", exact_counts.total())
    assert 0 <= exact_counts[item] - estimate <= total / (num_counters + 1)


def test_flat_map_accepts_custom_function_and_result_schema(spark):
    def generate_quotients(number):
        return ((divisor, [number / divisor]) for divisor in range(1, number or 0))

    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", None)], "name string, n int")
    result = flat_map(
        df,
        generate_quotients,
        "divisor int, rest array<double>",
        value="n",
        keep=["name"],
    )
    assert_same_rows(result, [("a", 0, 1, [3.0]), ("a", 1, 2, [1.5])])


@pytest.mark.parametrize("combine", [None, lambda left, right: (left[0] + right[0],)])
def test_fold_by_key_applies_values_in_order_from_initial_state(
    spark, skewed, skewed_rows, sliced, combine
):
    fold = FoldSpec(
        "trail string", ("",), lambda state, value: (f"{state[0]}{value},",), combine
    )
    initial_state = {"hot": "start,", "idle": "kept,"}
    result = fold_by_key(
        skewed,
        fold,
        keys=["key"],
        order=["place"],
        value="value",
        start=spark.createDataFrame(initial_state.items(), "key string, trail string"),
    )
    expected = dict(initial_state)
    for key, _, value in skewed_rows:
        expected[key] = f"{expected.get(key, '')}{value},"
    assert_same_rows(result, expected.items())


READING_RECORD = JsonRecordSchema(
    name=JsonField("sensor.name", "string", nullable=False),
    level=JsonField("level", "number", required=False, default=1.5),
    count=JsonField("n", "integer"),
)


def test_decode_fills_defaults_and_reports_first_error(spark):
    expected = {
        b'{"sensor.name":"a","n":2}': ("ok", "a", 1.5, 2),
        b'{"sensor.name":"a","n":null,"level":null,"other":[]}': (
            "ok",
            "a",
            None,
            None,
        ),
        b'{"sensor.name":1,"N":2}': ("missing_member", None, None, None),
        b'{"sensor.name":null,"n":2}': ("wrong_type", None, None, None),
        b'{"sensor.name":"a","n":2,"level":"2"}': ("wrong_type", None, None, None),
        b'[{"sensor.name":"a","n":2}]': ("not_object", None, None, None),
    }
    messages = spark.createDataFrame(
        [(value,) for value in expected], "msg_value binary"
    )
    decoded_df = READING_RECORD.decode(messages).select(
        "msg_value", "verdict", *READING_RECORD.columns
    )
    assert_same_rows(decoded_df, [(value, *row) for value, row in expected.items()])


def test_fast_path_decoding_matches_json_parser(spark):
    # Synthetic literals, many of them deliberately invalid JSON.
    strings = ['""', '"null"', '" é "', '"$1"', r'"\""', r'"A"', '"\t"', '"a"b"', "'a'"]
    numbers = (
        "0 -0 -0.0 01 1. .5 +1 7.0 -2.5E-3 1e99 1e999 1d 0x1 NaN ٣ true null".split()
    )
    numbers += ["9" * 18, "9" * 19, f"0.{'3' * 20}"]
    payloads = [
        *(f'{{"sensor.name":{name},"level":1,"n":1}}' for name in strings + numbers),
        *(
            f'{{"sensor.name": "a", "level": {level}, "n": 1}}'
            for level in strings + numbers
        ),
        *(
            f'{{"sensor.name":"a","level":null,"n":{count}}}'
            for count in strings + numbers
        ),
        '{"sensor_name":"a","level":1,"n":1}',
        '{"sensor.name":"a","level":1,"n":1}\n}',
    ]
    messages = spark.createDataFrame(
        [(payload,) for payload in payloads], "text string"
    )
    unpadded_df, padded_df = (
        READING_RECORD.decode(
            messages.withColumn("msg_value", concat(lit(padding), "text"))
        )
        for padding in ("", " ")
    )
    assert repr(collect_rows(unpadded_df.drop("msg_value"))) == repr(
        collect_rows(padded_df.drop("msg_value"))
    )


def test_record_encoding_round_trips(spark):
    rows = [('"\\\n\x00😀', 0.1 + 0.2, 2**63 - 1), ("", None, None), ("x", 1e-300, -1)]
    df = spark.createDataFrame(rows, "name string, level double, count long")
    decoded_df = READING_RECORD.decode(
        df.select(READING_RECORD.encode().alias("msg_value"))
    )
    assert collect_rows(decoded_df.select(*READING_RECORD.columns)) == rows
