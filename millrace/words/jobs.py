"""Streaming jobs over a topic of posts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.functions.text import words
from millrace.operators import frequent
from millrace.operators.records import decode_text
from millrace.sources.files import Location
from millrace.streaming.job import Job, Step
from millrace.streaming.outputs import BatchLog, BatchStateStore
from millrace.streaming.upserts import KeyedTable
from millrace.words.counts import answer_count_requests, word_counts


def get_word_count_table(path: Location) -> KeyedTable:
    """Return the table in which ``count_words`` stores its counts."""
    return KeyedTable(path, "word string, n bigint", ["word"])


def count_words(posts: DataFrame, job: Job) -> KeyedTable:
    """Maintain a running count of every word, upserting the counts that change in each batch."""
    texts_df = decode_text(posts)
    count_table = get_word_count_table(job.output("word_counts"))
    count_step = Step(
        "word_counts", word_counts(texts_df), count_table.upsert, mode="update"
    )
    job.run([count_step, job.quarantine("posts", texts_df, posts.columns)])
    return count_table


def serve_counts(requests: DataFrame, job: Job, count_table: KeyedTable) -> BatchLog:
    """Answer a stream of requests, using the latest snapshot of the count table for each batch."""
    answer_log = job.log(
        "answers", "request_id bigint, word string, n bigint, reply string"
    )

    def append_answers(batch_df: DataFrame, batch_id: int) -> None:
        answer_log.append(answer_count_requests(batch_df, count_table.read()), batch_id)

    job.run([Step("answers", requests, append_answers)])
    return answer_log


def track_frequent_words(
    posts: DataFrame, job: Job, share: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Report heavy hitters (words making up at least ``share`` of all words) with bounded state.

    Estimates undercount by at most ``error`` times the total. The state has ``1 / error`` rows.
    """
    job.pin(error=error)
    num_counters = math.ceil(1 / error)
    summary_store = BatchStateStore(
        job.output("word_summaries"), frequent.SUMMARY_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = summary_store.read(before=batch_id)
        summary_store.store(
            frequent.update_summary(
                previous_df, batch_df, words(col("text")), num_counters
            ),
            batch_id,
        )

    job.run([Step("word_summaries", decode_text(posts).select("text"), process_batch)])
    report_df = frequent.frequent_items(summary_store.read(), share, num_counters)
    return report_df.toDF("word", "estimate", "total_words")
