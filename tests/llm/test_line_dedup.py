"""Test line deduplication against a single-pass reference that tracks seen line windows."""

import random

import pytest

from millrace.llm import queries
from millrace.llm.line_dedup import deduplicate_lines, remove_duplicate_lines
from millrace.llm.queries_sql import LINE_DEDUP_SQL
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.documents import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    numbered,
    table,
    with_conflicting_columns,
)


def reference_line_dedup(rows, window=3):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (n, line.strip(" \t\r"))
            for n, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank) - window + 1):
            indices, content = zip(*non_blank[start : start + window])
            if content in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(content)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed
        ]
        yield doc_id, "\n".join(remaining_lines), len(lines), len(removed)


def test_corpus_dedup_matches_reference_and_sql(spark, data_dir, corpus_texts):
    expected = list(reference_line_dedup(corpus_texts.items()))
    assert any(0 < removed < total for *_, total, removed in expected)
    result = queries.deduplicated_lines(spark, data_dir)
    assert_same_rows(result, expected)
    assert_matches_sql(result, data_dir, LINE_DEDUP_SQL)


@pytest.mark.parametrize("window", [1, 3, 4])
def test_random_overlapping_texts_match_reference(spark, window):
    rng = random.Random(window)
    lines = ["a", "b", "c", "ab", "é 😀", "d", "e", " a\r", "", " "]
    rows = [
        (3 * n - 50, "\n".join(rng.choices(lines, k=rng.randrange(15))))
        for n in range(200)
    ]
    rng.shuffle(rows)
    assert_same_rows(
        remove_duplicate_lines(table(spark, rows), window),
        reference_line_dedup(rows, window),
    )


def test_removes_duplicates_within_long_document(spark):
    text = "\n".join(f"own {number}\nx\ny\nz" for number in range(20_000))
    assert_same_rows(
        remove_duplicate_lines(numbered(spark, [text])),
        reference_line_dedup([(0, text)]),
    )


def test_edge_case_rows_are_unchanged(spark):
    result = remove_duplicate_lines(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    )
    expected = [
        (n, t, 0 if t is None else t.count("\n") + 1, 0, "extra")
        for n, t in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed", "key"), expected
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nd"),
        (9, "a\nb\nc"),
        (9, "a\nb\nc"),
        (5, "x\ny\nz"),
        (5, "x\ny\nz\n"),
    ]
    actual = collect_rows(
        remove_duplicate_lines(table(spark, rows)).select("doc_id", "n_removed")
    )
    assert_same_rows(actual, [(None, 3), (9, 0), (9, 0), (5, 0), (5, 3)])


def test_drops_only_fully_duplicated_documents(spark):
    rows = [(1, "a\nb\nc"), (2, "a\n\nb\nc\n"), (3, "a\nb\nc\nd"), (4, ""), (5, None)]
    result = deduplicate_lines(with_conflicting_columns(table(spark, rows)))
    extra_values = ["extra"] * len(CONFLICTING_COLUMNS)
    assert_same_rows(
        result, [(*row, *extra_values) for row in [rows[0], (3, "d"), *rows[3:]]]
    )
