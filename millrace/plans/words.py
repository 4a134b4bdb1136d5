"""Word count queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.records import decode_text
from millrace.session import new_scratch_path
from millrace.sources.files import Location
from millrace.sources.tables import COUNT_REQUESTS, DOCUMENTS, POSITION_COLUMNS, POSTS
from millrace.streaming.job import Job
from millrace.words import counts, jobs


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the stored documents."""
    return counts.word_counts(DOCUMENTS.read_in(spark, data_dir))


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per word, with the word's index in its message."""
    return counts.explode_words(_read_posts(spark, data_dir), *POSITION_COLUMNS)


def word_count_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count over all posts and return the final counts."""
    job = Job.scratch(spark, "word_count_app")
    return jobs.count_words(POSTS.stream_in(spark, data_dir), job).read()


def word_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the posts' word counts into a table and look up each requested word."""
    table = jobs.get_word_count_table(
        Location(spark, new_scratch_path(spark, "word_counts"))
    )
    table.upsert(counts.word_counts(_read_posts(spark, data_dir)), batch_id=0)
    return counts.answer_count_requests(
        COUNT_REQUESTS.read_in(spark, data_dir), table.read()
    )


def word_lookup_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested word's count as of the request timestamp."""
    requests_df = COUNT_REQUESTS.read_in(spark, data_dir)
    return counts.answer_count_requests_as_of(requests_df, _read_posts(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 fastest-growing words for each day."""
    return counts.trending(_read_posts(spark, data_dir))


def word_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the stream, using a fixed-size sketch."""
    job = Job.scratch(spark, "word_heavy_hitters")
    return jobs.track_frequent_words(POSTS.stream_in(spark, data_dir), job)


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_text(POSTS.read_in(spark, data_dir))
