"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.batches import lengths_to_offsets
from millrace.llm.jaccard_join import JaccardJoin
from millrace.llm.prefix_tree import OrderedSets, PrefixTree
from millrace.llm.queries_sql import SHINGLE_GROUPS_SQL
from millrace.llm.set_join import CandidateCells
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import documents
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    find_connected_components,
    numbered,
    brute_force_similar_pairs,
    table,
)


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def expected_groups(sets, pairs):
    component_ids = find_connected_components(sets, pairs)
    canonical_ids = find_connected_components(
        sets, [pair for pair in pairs if pairs[pair] == 1]
    )
    return [
        (key, len(shingle_set), component_ids[key], canonical_ids[key])
        for key, shingle_set in sets.items()
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([1, 40]),
    st.integers(1, 100),
)
def test_prefix_tree_matches_brute_force(base_sets, scale, percent):
    sets = [
        {n * scale + i for n in base_set for i in range(scale)}
        for base_set in base_sets
    ]
    sizes = np.array([len(items) for items in sets])
    set_ids = np.arange(len(sets))
    ordered = OrderedSets(
        np.concatenate([sorted(items) for items in sets]),
        lengths_to_offsets(sizes),
        sizes,
    )
    actual = {
        (probe, indexed): overlap / (sizes[probe] + sizes[indexed] - overlap)
        for indexed, probes, overlaps in PrefixTree(ordered, set_ids).matches(
            set_ids, percent
        )
        for probe, overlap in zip(probes, overlaps)
        if probe < indexed
    }
    assert actual == brute_force_similar_pairs(dict(enumerate(sets)), percent)


def test_corpus_groups_match_brute_force_and_sql(spark, data_dir, corpus_texts):
    sets = {doc_id: shingles(text, 4) for doc_id, text in corpus_texts.items()}
    pairs = brute_force_similar_pairs(sets, 85)
    assert min(pairs.values()) < 1
    result = queries.near_duplicate_groups(spark, data_dir)
    assert_same_rows(result, expected_groups(sets, pairs))
    assert_matches_sql(result, data_dir, SHINGLE_GROUPS_SQL)


@pytest.mark.parametrize(("words", "percent", "seats"), [(4, 85, 6), (2, 55, 20)])
def test_groups_and_links_for_clusters_spanning_many_blocks(
    spark, sliced, words, percent, seats
):
    texts = documents.families(seed=percent)
    sets = {doc_id: shingles(text, words) for doc_id, text in enumerate(texts)}
    pairs = brute_force_similar_pairs(sets, percent)
    groups = expected_groups(sets, pairs)
    canonical_ids = {copy_of for *_, copy_of in groups}
    join = JaccardJoin(numbered(spark, texts), words, percent, seats)
    assert_same_rows(join.groups(), groups)
    assert_same_rows(
        join.links(), [(*ids, pairs[ids]) for ids in pairs if canonical_ids >= set(ids)]
    )
    assert_same_rows(
        join.link_counts(), [(key, sum(key in ids for ids in pairs)) for key in sets]
    )


def test_large_near_duplicate_cluster_skips_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        CandidateCells, "_block_pairs", lambda *_: pytest.fail("blocks were paired")
    )
    original = " ".join(documents.generate_words(random.Random(0), 200))
    near_duplicates = numbered(
        spark, [f"{original} copy{number}" for number in range(300)]
    )
    groups = JaccardJoin(near_duplicates, block_seats=10).groups()
    assert_same_rows(groups.groupBy("component_id").count(), [(0, 300)])


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(spark):
    words = [f"t{number}" for number in range(23)]
    rows = [
        *EDGE_CASE_ROWS,
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
        (12, " ".join(words[4:])),
        (13, "ONE\x0b"),
        (14, "A row  WITHOUT an id"),
        (15, documents.LONG_TEXT + " and a little more"),
        (16, "ÜNÏCÖDÉ 😀 漢字かな é ß\x00İ"),
    ]
    join = JaccardJoin(
        documents.with_conflicting_columns(table(spark, rows)), words=4, percent=85
    )
    duplicate_of = {11: 10, 13: 5, None: 14, 2**63 - 1: 15}
    expected = [
        (n, len(shingles(text, 4)), duplicate_of.get(n, n) if text else n)
        for n, text in rows
    ]
    assert_same_rows(join.groups().drop("copy_of"), expected)
    deduplicated_rows = {
        (n, text) for n, text in rows if n not in duplicate_of or text is None
    }
    extra_values = ["extra"] * len(documents.CONFLICTING_COLUMNS)
    assert_same_rows(
        join.keep_one_per_group(), [(*row, *extra_values) for row in deduplicated_rows]
    )


def test_rejects_non_integer_percent_threshold(spark):
    with pytest.raises(ValueError, match="percentage"):
        JaccardJoin(table(spark, []), percent=0.8)
