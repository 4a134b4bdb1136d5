"""Test pipeline filtering and checkpointing, and every query on edge-case and empty tables."""

import json
import random
import re

import pytest
from pyspark.sql.functions import assert_true, col, length, lit, replace, when

import corpus_pipeline
from millrace.llm import queries
from millrace.llm.__main__ import main
from millrace.llm.queries import QUERIES
from tests.compare import assert_same_rows
from tests.llm.documents import EDGE_CASE_ROWS, table, with_conflicting_columns

parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


def write_tables(spark, data_dir, rows, items=()):
    language = when(col("text").rlike("[a-z]"), "en")
    metadata_columns = {
        "lang": language,
        "source": lit("test"),
        "n_chars": length("text"),
    }
    # Deliberately replace NUL characters with an invalid UTF-8 byte.
    malformed_text = replace("text", lit("\0"), lit(b"\xff").cast("string"))
    docs = table(spark, rows).withColumns(metadata_columns | {"text": malformed_text})
    with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    labels = docs.selectExpr("doc_id", "nullif(int(pmod(doc_id, 3)), 2) AS toxic")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    benchmark = spark.createDataFrame(list(enumerate(items)), queries.BENCHMARK.schema)
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_ROWS,
        [None, "", EDGE_CASE_ROWS[5][1]],
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


def test_pipeline_removes_unidentified_duplicate_and_contaminated_text(spark, tmp_path):
    rng = random.Random(0)
    syllables = "an ble con der ing ly ment pro sta ter tion ver".split()

    def generate_lines(count):
        return [
            " ".join("".join(rng.choices(syllables, k=3)) for _ in range(30))
            for _ in range(count)
        ]

    clean_lines, [unique_line], [item] = (
        [generate_lines(6) for _ in range(20)],
        generate_lines(1),
        generate_lines(1),
    )
    clean_texts = {doc_id: "\n".join(lines) for doc_id, lines in enumerate(clean_lines)}
    dirty_texts = {
        30: "12345 !!!",
        31: "これは日本語の文章です",
        32: clean_texts[0],
        33: "\n".join([unique_line, *clean_lines[1][2:5]]),
        34: " ".join(clean_lines[2]) + " again",
        35: " ".join([*generate_lines(2), item]),
    }
    data_dir = write_tables(
        spark, tmp_path, (clean_texts | dirty_texts).items(), [item]
    )
    result = queries.byte_bpe(spark).decode(corpus_pipeline.run(spark, data_dir))
    expected = [
        (doc_id, text, len(text), text)
        for doc_id, text in (clean_texts | {33: unique_line}).items()
    ]
    verified = result.filter("round_trips").select(
        "doc_id", "text", "n_chars", "decoded_text"
    )
    assert_same_rows(verified, expected)


def test_failed_run_resumes_from_last_checkpoint(
    spark, odd_dir, empty_dir, tmp_path, monkeypatch
):
    calls = []

    def drop_nulls(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("text IS NOT NULL")

    def fail_once(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(assert_true(lit(len(calls) > 2), "planned stop").isNull())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_nulls), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="planned stop"):
        corpus_pipeline.run_checkpointed(spark, odd_dir, str(tmp_path))
    result = corpus_pipeline.run_checkpointed(spark, odd_dir, str(tmp_path))
    expected = [(doc_id,) for doc_id, text in EDGE_CASE_ROWS if text is not None]
    assert calls == ["first", "second", "second"]
    assert_same_rows(result.select("doc_id"), expected)
    assert json.loads((tmp_path / "second.json").read_text())["documents"] == len(
        expected
    )
    with pytest.raises(ValueError, match="other data"):
        corpus_pipeline.run_checkpointed(spark, empty_dir, str(tmp_path))
    assert corpus_pipeline.run(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("line_dedup", 0),
        ("near_duplicates", 1),
        ("decontamination", 2),
        ("language_id", None),
    ],
)
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, odd_dir, side_by_side, name, dropped
):
    def check(name, dropped):
        docs = with_conflicting_columns(queries.CORPUS.read_in(spark, odd_dir))
        result = dict(corpus_pipeline.STAGES)[name](spark, docs, odd_dir)
        assert result.dtypes == docs.dtypes and result.exceptAll(docs).isEmpty()
        assert dropped is None or result.count() == len(EDGE_CASE_ROWS) - dropped

    side_by_side(check)


@parametrize_queries
def test_query_returns_one_row_per_edge_case_row(
    spark, odd_dir, tmp_path, side_by_side, query
):
    def check(query):
        target = f"{tmp_path}/{query.__name__}"
        main([query.__name__, "--data-dir", odd_dir, "--target", target], spark)
        assert_same_rows(
            spark.read.parquet(target).select("doc_id"), [r[:1] for r in EDGE_CASE_ROWS]
        )

    side_by_side(check)


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, *QUERIES], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, side_by_side, query):
    def check(query):
        assert query(spark, empty_dir).collect() == []

    side_by_side(check)
