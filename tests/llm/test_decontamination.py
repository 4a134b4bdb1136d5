"""Test greedy string tiling against a naive reference, and leak detection on synthetic data."""

import random
import tracemalloc

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import decontamination, queries
from millrace.llm.decontamination import Decontaminator
from millrace.llm.tiling import greedy_string_tiling
from millrace.operators import joins
from millrace.session import configured
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.llm import documents
from tests.llm.documents import EDGE_CASE_ROWS, generate_words, table

ITEM_SCHEMA = "item_id bigint, text string"


def reference_tiles(item, doc, min_match):
    item, doc, tiles = list(item), list(doc), []

    def match_length(i, d):
        pairs = enumerate(zip([*item[i:], None], [*doc[d:], None]))
        return next(length for length, (a, b) in pairs if a is None or a != b)

    while item and doc:
        starts = [(i, d) for i in range(len(item)) for d in range(len(doc))]
        i, d = max(starts, key=lambda start: match_length(*start))
        if (length := match_length(i, d)) < min_match:
            break
        item[i : i + length] = doc[d : d + length] = [None] * length
        tiles.append((i, d, length))
    return tiles


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_tiling_matches_reference(item, doc, min_match):
    actual = greedy_string_tiling(
        np.array(item, np.uint64), np.array(doc, np.uint64), min_match
    )
    assert actual == reference_tiles(item, doc, min_match)


def test_tiling_memory_is_linear_for_repeated_phrases():
    def repeat_phrase(times, first_separator):
        return np.array(
            [(1, 2, 3, 4, first_separator + n) for n in range(times)], np.uint64
        ).ravel()

    item = repeat_phrase(200, first_separator=10)
    doc = repeat_phrase(20_000, first_separator=1_000)
    tracemalloc.start()
    tiles = greedy_string_tiling(item, doc, 4)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert tiles == [(5 * n, 5 * n, 4) for n in range(200)] and peak_bytes < 200 * len(
        doc
    )


def test_tiling_ignores_hash_collisions():
    # A Thue-Morse sequence and its complement collide under any polynomial hash modulo 2 ** 64.
    item = (np.bitwise_count(np.arange(4_096)) % 2).astype(np.uint64)
    tiles = greedy_string_tiling(item, 1 - item, 4)
    assert tiles == [(0, 2_048, 2_048), (2_048, 0, 2_048)]


def test_flags_corpus_documents_containing_benchmark_items(
    spark, data_dir, corpus_texts
):
    def normalize(text):
        return f" {' '.join(regex.findall(r'[\p{L}\p{M}\p{N}]+', text.lower()))} "

    items = [
        normalize(text)
        for (text,) in fetch_sql_rows(data_dir, "SELECT text FROM benchmark")
    ]
    texts = {doc_id: normalize(text) for doc_id, text in corpus_texts.items()}
    expected = [(n, any(item in text for item in items)) for n, text in texts.items()]
    assert any(contaminated for _, contaminated in expected)
    result = queries.benchmark_contamination(spark, data_dir)
    assert_same_rows(result.select("doc_id", "contaminated"), expected)


@pytest.fixture(params=["broadcast", "shuffled"])
def any_size(request, spark, monkeypatch):
    """Run with default limits, then as if the benchmark exceeded the broadcast and filter limits."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 64)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_detects_reordered_edited_and_partial_leaks(spark, any_size):
    rng = random.Random(0)
    item, other_item = (
        [f"{letter}{number}" for number in range(40)] for letter in "qr"
    )
    sentences = [
        item[start : start + 5] + generate_words(rng, 3) for start in range(0, 40, 5)
    ]
    cases = {
        20: (generate_words(rng, 50) + [word.upper() + "," for word in item], 1, 1.0),
        21: ([word for sentence in reversed(sentences) for word in sentence], 1, 1.0),
        22: (
            [word if index % 10 else "edit" for index, word in enumerate(item)],
            1,
            0.9,
        ),
        23: ([documents.LONG_TEXT, *item[:20]], 1, 0.5),
        24: ((item[:12] + item[20:27]) * 5, 0, 0.0),
        25: (rng.sample(item, 40), 0, 0.0),
        26: (other_item + item, 2, 1.0),
        27: (item[5:18], 1, 0.325),
    }
    items = [(7, " ".join(item)), (3, " ".join(item)), (4, " ".join(other_item))]
    benchmark = spark.createDataFrame(
        [*items, (5, "one"), (6, ""), (None, None)], ITEM_SCHEMA
    )
    rows = [(doc_id, " ".join(words)) for doc_id, (words, *_) in cases.items()] * 2
    docs = documents.with_conflicting_columns(table(spark, rows + EDGE_CASE_ROWS))
    flagged = Decontaminator(benchmark).flag(docs)
    expected = [
        (n, k > 0, k, 3 if k else None, coverage)
        for n, (_, k, coverage) in cases.items()
    ] * 2
    expected += [(doc_id, False, 0, None, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    result = flagged.select("doc_id", "contaminated", "n_items", "item_id", "coverage")
    assert_same_rows(result, expected)
    expected_tiles = [{"item_word": 0, "doc_word": 50, "length": 40}]
    assert (
        collect_rows(flagged.filter("doc_id = 20").select("tiles"))
        == [(expected_tiles,)] * 2
    )

    clean_docs = Decontaminator(benchmark).keep_clean(docs)
    assert clean_docs.columns == docs.columns
    assert_same_rows(
        clean_docs.select("doc_id"), [row[:1] for row in expected if not row[1]]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    clean_docs = Decontaminator(spark.createDataFrame([], ITEM_SCHEMA)).keep_clean(
        table(spark, EDGE_CASE_ROWS)
    )
    assert_same_rows(clean_docs, EDGE_CASE_ROWS)
