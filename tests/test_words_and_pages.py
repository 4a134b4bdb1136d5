"""Tests for word and page queries whose results are approximate or only partly specified."""

import pytest

from millrace.plans import pages, words
from millrace.plans.pages_sql import VIEWS_CTE
from millrace.plans.words_sql import POST_WORD_COUNTS
from tests.compare import (
    assert_one_partition_per_key,
    assert_same_rows,
    exact_page_rank,
    collect_rows,
    fetch_sql_rows,
)


def test_heavy_hitters_are_within_error_bounds(spark, any_dir):
    exact = dict(fetch_sql_rows(any_dir, POST_WORD_COUNTS))
    total = sum(exact.values())
    heavy_hitters = collect_rows(words.word_heavy_hitters(spark, any_dir))
    assert {word for word in exact if exact[word] >= 0.001 * total} <= {
        row[0] for row in heavy_hitters
    }
    for word, estimate, total_words in heavy_hitters:
        assert total_words == total and exact[word] >= 0.0005 * total
        assert abs(estimate - exact[word]) <= 0.00025 * total


def test_rekeyed_views_are_unchanged_and_partitioned_by_page(spark, any_dir):
    topic = pages.page_view_rekey(spark, any_dir)
    expected_sql = (
        f"WITH {VIEWS_CTE} SELECT partition_no, msg_offset, page_id, doc FROM viewed"
    )
    assert_same_rows(topic.drop("partition_no"), fetch_sql_rows(any_dir, expected_sql))
    assert_one_partition_per_key(topic, "new_key")
    assert topic.filter("partition_no NOT BETWEEN 0 AND 7").isEmpty()


def test_unique_users_are_within_tolerance_and_view_counts_are_exact(spark, any_dir):
    exact_sql = f"""
    WITH {VIEWS_CTE} SELECT page_id, period, count(*), count(DISTINCT user_name)
    FROM (SELECT *, unnest([msg_time::DATE::VARCHAR, 'all']) AS period FROM viewed) GROUP BY ALL
    """
    exact = {row[:3]: row[3] for row in fetch_sql_rows(any_dir, exact_sql)}
    estimated = {
        row[:3]: row[3]
        for row in collect_rows(pages.page_unique_users_approx(spark, any_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_flow_rank_converges_to_exact_page_rank(spark, any_dir):
    transitions_sql = f"""
    WITH {VIEWS_CTE} SELECT lag(page_id) OVER w AS origin, page_id, 1 FROM viewed
    WHERE user_name IS NOT NULL
    WINDOW w AS (PARTITION BY user_name ORDER BY msg_time, partition_no, msg_offset)
    QUALIFY origin <> page_id AND msg_time <= lag(msg_time) OVER w + INTERVAL 30 MINUTE
    """
    page_rows = fetch_sql_rows(
        any_dir, f"WITH {VIEWS_CTE} SELECT DISTINCT page_id FROM viewed"
    )
    expected = exact_page_rank(
        [page for (page,) in page_rows], fetch_sql_rows(any_dir, transitions_sql)
    )
    scores = dict(collect_rows(pages.page_flow_rank(spark, any_dir)))
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)
