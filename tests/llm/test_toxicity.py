"""Test the toxicity model on held-out labels and FTRL against the published update rule."""

import math
import random
import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import expr

from millrace.llm import queries, toxicity
from millrace.llm.ftrl import Ftrl
from millrace.llm.toxicity import ToxicityModel
from tests.compare import assert_same_rows, collect_rows, fetch_sql_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    numbered,
    generate_words,
    table,
    with_conflicting_columns,
)


def fit_toxicity_model(spark, examples):
    rows = [(doc_id, *example) for doc_id, example in enumerate(examples)]
    labeled_df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return ToxicityModel.fit(
        *(with_conflicting_columns(labeled_df.drop(c)) for c in ("toxic", "text"))
    )


def test_ftrl_update_matches_reference_implementation():
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.4, l2=0.1)
    rng = random.Random(0)
    z = np.zeros(6)
    n = np.zeros(6)
    ref_z = [0.0] * 6
    ref_n = [0.0] * 6

    def ref_weight(i):
        if abs(ref_z[i]) <= 0.4:
            return 0
        thresholded_z = ref_z[i] - math.copysign(0.4, ref_z[i])
        return -thresholded_z / ((1 + math.sqrt(ref_n[i])) / 0.5 + 0.1)

    for _ in range(200):
        example = {i: rng.uniform(0.5, 2) for i in rng.sample(range(6), 3)}
        label, weights = int(0 in example), {i: ref_weight(i) for i in example}
        probability = 1 / (
            1 + math.exp(-sum(weights[i] * x for i, x in example.items()))
        )
        for i, x in example.items():
            gradient = (probability - label) * x
            sigma = (math.sqrt(ref_n[i] + gradient**2) - math.sqrt(ref_n[i])) / 0.5
            ref_z[i] += gradient - sigma * weights[i]
            ref_n[i] += gradient**2
        optimizer.learn(
            z, n, np.array([*example]), np.array([*example.values()]), label
        )
    assert optimizer.weights(z, n) == pytest.approx([ref_weight(i) for i in range(6)])


def test_held_out_recall_and_false_positive_rate(spark, large_data_dir):
    labels = dict(fetch_sql_rows(large_data_dir, "SELECT doc_id, toxic FROM labels"))
    scored_rows = collect_rows(queries.toxicity_scores(spark, large_data_dir))
    predictions_by_label = {0: [], 1: []}
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and doc_id in labels:
            predictions_by_label[labels[doc_id]].append(predicted)
    assert (
        fmean(predictions_by_label[1]) >= 0.9 and fmean(predictions_by_label[0]) <= 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, corpus, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.LABELS.read_in(spark, data_dir).withColumn(
        "toxic", flipped_label
    )
    labels_df.union(labels_df).write.parquet(f"{tmp_path}/labels.parquet")
    corpus.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = collect_rows(queries.toxicity_scores(spark, data_dir))
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)


def test_sharded_training_learns_toxic_skip_gram(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_SHARD", 150)
    monkeypatch.setattr(toxicity, "TEXT_BYTES_PER_SHARD", 40_000)
    rng, rows = random.Random(0), []
    # The synthetic toxic pattern is "you ... turnip", with exactly one word in between.
    for label in [0, 0, 1] * 200:
        gap_words = [f"x{rng.randrange(999)}" for _ in range(1 if label else 4)]
        words = [
            *generate_words(rng, 20),
            "you",
            *gap_words,
            "turnip",
            *generate_words(rng, 20),
        ]
        rows.append((" ".join(words), label))
    edge_cases = [(None, 1), ("", 0), ("unlabelled", None), ("mislabelled", 7)]
    model = fit_toxicity_model(spark, rows + edge_cases)
    assert 0 < len(model.features) < 100

    texts = [
        "YOU utter turnip!",
        f"{LONG_TEXT} you old turnip",
        "you may peel a turnip",
    ]
    predictions_df = (
        model.score(numbered(spark, texts)).orderBy("doc_id").selectExpr("score >= 0.5")
    )
    assert collect_rows(predictions_df) == [(True,), (True,), (False,)]
    no_tokens_df = model.score(
        with_conflicting_columns(table(spark, EDGE_CASE_ROWS[:4]))
    ).select("score")
    assert_same_rows(no_tokens_df, [(1 / (1 + math.exp(-model.bias)),)] * 4)


def test_score_increases_with_term_frequency(spark):
    rng = random.Random(0)

    def make_text(repeats):
        # The synthetic toxic pattern is frequent repetition of "turnip".
        return " ".join(
            word for _ in range(repeats) for word in ["turnip", *generate_words(rng, 9)]
        )

    non_toxic = [
        (" ".join([make_text(n % 2), *generate_words(rng, 90)]), 0) for n in range(600)
    ]
    model = fit_toxicity_model(
        spark, non_toxic + [(make_text(10), 1) for _ in range(200)]
    )
    docs_df = numbered(spark, ["turnip", "turnip " * 3, "turnip " * 10])
    low_tf, mid_tf, high_tf = collect_rows(
        model.score(docs_df).orderBy("doc_id").select("score")
    )
    assert low_tf < mid_tf < high_tf


@pytest.mark.parametrize(("labels", "side"), [([], 0), ([0] * 30, -1), ([1] * 30, 1)])
def test_scores_every_row_with_empty_or_single_class_training_set(spark, labels, side):
    rows = [(f"some text {i}", label) for i, label in enumerate(labels)]
    model = fit_toxicity_model(spark, rows)
    signs_df = model.score(table(spark, EDGE_CASE_ROWS)).selectExpr("sign(score - 0.5)")
    assert collect_rows(signs_df) == [(side,)] * len(EDGE_CASE_ROWS)
