"""Test cross-parsing against naive substring search, and language ID against held-out labels."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, max_by, when

from millrace.llm import queries
from millrace.llm.batches import lengths_to_offsets
from millrace.llm.language import LanguageModel
from millrace.llm.staging import sample_per_label
from millrace.llm.suffix_automaton import (
    BLOCK_BYTES,
    TextBlocks,
    build_packed_automaton,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    numbered,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(corpus):
    return LanguageModel.fit(corpus)


def count_greedy_phrases(text, source):
    count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in source:
            length += 1
        text, count = text[length:], count + 1
    return count


def assert_matches_greedy_parse(texts, source):
    data = np.frombuffer(b"".join(texts), np.uint8)
    blocks = TextBlocks(
        data, lengths_to_offsets(np.array([len(text) for text in texts]))
    )
    expected = [count_greedy_phrases(text, source) for text in texts]
    assert blocks.phrases(build_packed_automaton(source)).tolist() == expected


@settings(max_examples=60, deadline=None)
@given(
    st.text("ab é\x00", max_size=80),
    st.lists(st.text("abc é\x00"), min_size=1, max_size=5),
)
def test_phrase_counts_match_greedy_parse(source, texts):
    texts = [text.encode() for text in (*texts, source * 30, "".join(texts) * 20)]
    assert_matches_greedy_parse(texts, source.encode())


def test_phrase_can_span_multiple_blocks():
    source = bytes(random.Random(0).choices(b"abcd", k=6 * BLOCK_BYTES))
    assert_matches_greedy_parse(
        [source, b"", source[7:] + source, source[:BLOCK_BYTES]], source
    )


@pytest.mark.parametrize("period", [5, 7, 11])
def test_periodic_text_whose_block_parses_never_synchronize(period):
    assert_matches_greedy_parse(
        [b"a" * (40 * BLOCK_BYTES + 3), b"a" * BLOCK_BYTES], b"a" * period
    )


def test_predicts_held_out_documents_without_label_leakage(
    spark, data_dir, corpus, tmp_path
):
    labels = dict(collect_rows(corpus.select("doc_id", "lang")))
    predictions = collect_rows(queries.language_predictions(spark, data_dir))
    held_out = [row for row in predictions if row[1]]
    assert len(predictions) == len(labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    assert {row[0] for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert sum(row[2] == labels[row[0]] for row in held_out) >= 0.97 * len(held_out)

    is_held_out = col("doc_id").isin([row[0] for row in held_out])
    mislabeled = corpus.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabeled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(queries.language_predictions(spark, str(tmp_path)), predictions)


def test_prediction_uses_full_text_not_just_prefix(spark, corpus, model):
    longest = dict(collect_rows(corpus.groupBy("lang").agg(max_by("text", "n_chars"))))
    mixed = longest["en"] + longest["de"] * (
        2 + 2 * len(longest["en"]) // len(longest["de"])
    )
    assert collect_rows(
        model.predict(numbered(spark, [mixed])).select("lang_pred")
    ) == [("de",)]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = model.predict(with_conflicting_columns(table(spark, EDGE_CASE_ROWS)))
    rows = collect_rows(predictions.select("text", "lang_pred", "score"))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, language, score in rows:
        if any(character.isalpha() for character in text or ""):
            assert language in model.automata and 0 <= score <= 1
        else:
            assert (language, score) == ("und", 0)


def test_keeps_prose_and_drops_unknown_scripts(spark, corpus, model):
    assert model.keep_identified(corpus).count() >= 0.99 * corpus.count()
    unidentifiable = numbered(
        spark, [None, "", "12 + 30", "これは日本語の文章です", "Это русский текст"]
    )
    assert model.keep_identified(unidentifiable).collect() == []


def test_low_resource_language_is_detected_without_false_positives(spark, corpus):
    low_resource = spark.createDataFrame(
        [("это очень короткий русский текст", "ru")], ["text", "lang"]
    )
    model = LanguageModel.fit(
        corpus.select("text", "lang").union(low_resource), source_bytes=20_000
    )
    assert model.predict(corpus).filter("lang_pred = 'ru'").isEmpty()
    assert model.predict(numbered(spark, ["Русский текст"])).first().lang_pred == "ru"


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs = table(spark, EDGE_CASE_ROWS).withColumn("lang", lit(None).cast("string"))
    predictions = LanguageModel.fit(docs).predict(docs)
    assert collect_rows(predictions.select("lang_pred", "score")) == [
        ("und", 0.0)
    ] * len(EDGE_CASE_ROWS)


def test_sample_per_label_is_bounded_and_ignores_duplicates_and_order(spark):
    rows = [("many", f"text {n}") for n in range(900)] + [
        ("few", "a"),
        (None, "b"),
        ("few", None),
    ]
    shuffled_duplicates = random.Random(0).sample(rows * 3, 3 * len(rows))
    samples = [
        sorted(
            collect_rows(
                sample_per_label(spark.createDataFrame(data, ["label", "text"]), 20)
            )
        )
        for data in (rows, shuffled_duplicates)
    ]
    assert samples[0] == samples[1] and [row[0] for row in samples[0]] == [
        "few",
        *["many"] * 20,
    ]
