"""Tokenize a ``text`` column, count words, and answer word count requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    datediff,
    explode,
    lag,
    posexplode,
    row_number,
    to_json,
    when,
    zeroifnull,
)

from millrace.functions.text import words
from millrace.operators.joins import as_of_join, salted_lookup_join
from millrace.operators.ordered import running_sum


def explode_words(texts: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per word occurrence, with its position in the text as ``word_no``."""
    return texts.select(
        *keep_columns, posexplode(words(col("text"))).alias("word_no", "word")
    )


def word_counts(texts: DataFrame, *group_columns: str) -> DataFrame:
    """Count each word as ``n``, overall or per group. Supports batch and streaming input."""
    words_df = texts.select(*group_columns, explode(words(col("text"))).alias("word"))
    return words_df.groupBy(*group_columns, "word").agg(count("*").alias("n"))


def answer_count_requests(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each request's count (0 for an unseen word) and the JSON reply ``{word: count}``."""
    valid_requests_df = requests.filter(col("word").isNotNull()).select(
        "request_id", "word"
    )
    joined_df = salted_lookup_join(
        valid_requests_df, counts, ["word"], "request_id"
    ).withColumn("n", zeroifnull("n"))
    reply = to_json(create_map("word", "n"))
    return joined_df.select("request_id", "word", "n", reply.alias("reply"))


def answer_count_requests_as_of(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each request's count over the posts with ``msg_time <= requested_at``."""
    valid_requests_df = requests.filter(col("word").isNotNull()).select(
        "request_id", "word", col("requested_at").alias("msg_time")
    )
    increments_df = word_counts(posts, "msg_time").withColumnRenamed("n", "increment")
    requested_increments_df = increments_df.join(
        valid_requests_df.select("word").distinct(), "word", "left_semi"
    )
    joined_df = as_of_join(
        valid_requests_df,
        requested_increments_df,
        ["word"],
        "msg_time",
        "request_id",
        n=running_sum(col("increment")),
    )
    return joined_df.select("request_id", "word", zeroifnull("n").alias("n"))


def trending(posts: DataFrame, top_n: int = 20, smoothing: int = 10) -> DataFrame:
    """Return each day's top words by day-over-day growth.

    Growth is ``(n + smoothing) / (previous_n + smoothing)``, so that a rare word doesn't rank first
    by going from 0 to 1. Each task keeps only its local top N per day before the ranking shuffle.
    """
    daily_counts_df = word_counts(
        posts.withColumn("post_date", col("msg_time").cast("date")), "post_date"
    )
    word_window = Window.partitionBy("word").orderBy("post_date")
    is_consecutive_day = datediff("post_date", lag("post_date").over(word_window)) == 1
    growth = (col("n") + smoothing) / (col("previous_n") + smoothing)
    rank_window = Window.partitionBy("post_date").orderBy(growth.desc(), "word")
    return (
        daily_counts_df.withColumn(
            "previous_n",
            when(is_consecutive_day, lag("n").over(word_window)).otherwise(0),
        )
        .filter(col("n") > col("previous_n"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("post_date", "rank_no", "word", "n", "previous_n")
    )
