"""Test spot signatures against a Python reference, and their groups against brute force."""

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from millrace.llm import queries
from millrace.llm.spot_signatures import (
    SpotSignatures,
    length_partition,
    jaccard_similarity,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm import documents
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    find_connected_components,
    numbered,
    brute_force_similar_pairs,
    table,
)


def reference_signatures(text, config=SpotSignatures()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    anchors = set(config.anchors)
    lookahead = config.chain * config.distance

    def build_chain(first, following):
        return (first, *following[config.distance - 1 : lookahead : config.distance])

    signatures, following = set(), []
    for word in reversed(words):
        if word not in anchors:
            following = [word, *following[:lookahead]]
        elif following:
            signatures.add(build_chain(word, following))
    unanchored = (
        build_chain(word, words[n + 1 : n + 1 + lookahead])
        for n, word in enumerate(words)
    )
    return signatures or set(unanchored) or {text or ""}


def expected_groups(texts, percent):
    sets = {doc_id: reference_signatures(text) for doc_id, text in texts.items()}
    component_ids = find_connected_components(
        sets, brute_force_similar_pairs(sets, percent)
    )
    return [
        (doc_id, len(signatures), component_ids[doc_id])
        for doc_id, signatures in sets.items()
    ]


def test_chains_skip_stopwords():
    assert reference_signatures("At a rally to kick off, the end.") == {
        ("at", "rally", "kick"),
        ("a", "rally", "kick"),
        ("to", "kick", "off"),
        ("the", "end"),
    }


@pytest.mark.parametrize(
    "spots", [SpotSignatures(), SpotSignatures(("the", "is"), 3, 2)]
)
def test_jaccard_similarity_matches_reference(spark, spots):
    texts = (
        sorted(documents.families(seed=0))
        + [text for _, text in EDGE_CASE_ROWS]
        + ["x y z", "x y"]
    )
    pairs = spark.createDataFrame(
        list(zip(texts, texts[1:])), "one string, other string"
    )
    left = spots.of(col("one"))
    right = spots.of(col("other"))
    sets = [reference_signatures(text, spots) for text in texts]
    expected = [(len(a), len(a & b) / len(a | b)) for a, b in zip(sets, sets[1:])]
    assert_same_rows(
        pairs.select(F.size(left), jaccard_similarity(left, right)), expected
    )


def test_fingerprint_ignores_navigation_boilerplate_and_case(spark):
    article = "The council voted to close a bridge, and traffic is slow today."
    texts = [
        article,
        f"Home | Sport\n{article.upper()}\nImprint",
        article.replace("close", "open"),
    ]
    docs = documents.with_conflicting_columns(numbered(spark, texts))
    fingerprints = collect_rows(
        SpotSignatures().fingerprint(docs).orderBy("doc_id").select("fingerprint")
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_candidate_pairs_fall_in_same_or_adjacent_length_partitions(spark, percent):
    size = col("id")
    max_size = expr(f"id * 100 div {percent}")
    gap = length_partition(max_size, percent) - length_partition(size, percent)
    assert spark.range(1, 100_000).filter(gap > 1).isEmpty()


def test_corpus_groups_match_brute_force(spark, data_dir, corpus_texts):
    result = queries.spot_signature_groups(spark, data_dir)
    assert_same_rows(result, expected_groups(corpus_texts, 80))


def test_groups_for_clusters_spanning_many_blocks_and_edge_case_rows(spark):
    texts = dict([*EDGE_CASE_ROWS[:2], *enumerate(documents.families(1), start=100)])
    edge_rows = EDGE_CASE_ROWS[2:]
    result = SpotSignatures().groups(
        table(spark, [*texts.items(), *edge_rows]), 85, block_seats=5
    )
    edge_groups = [
        (doc_id, len(reference_signatures(text)), doc_id if text else 1)
        for doc_id, text in edge_rows
    ]
    assert_same_rows(result, expected_groups(texts, 85) + edge_groups)
