"""Queries for page views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit

from millrace.pages import jobs, views
from millrace.session import new_scratch_path
from millrace.sources.tables import PAGE_VIEWS
from millrace.sources.topics import get_header
from millrace.streaming.job import Job


def page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in batch mode."""
    return views.view_counts(_read_views(spark, data_dir))


def page_view_count_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running view counts per page after processing the entire stream."""
    job = Job.scratch(spark, "page_view_count_app")
    return jobs.count_views(PAGE_VIEWS.stream_in(spark, data_dir), job).read()


def page_view_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view with its page's running count."""
    return views.build_count_changelog(_read_views(spark, data_dir))


def page_view_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the views to a topic keyed by page and read them back."""
    job = Job.scratch(spark, "page_view_rekey")
    topic = jobs.rekey_views(PAGE_VIEWS.stream_in(spark, data_dir), job)
    return topic.read().select(
        get_header("source_partition", "long"),
        get_header("source_offset", "long"),
        col("msg_key").cast("string").alias("new_key"),
        col("msg_value").cast("string").alias("payload"),
        "partition_no",
    )


def page_view_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's views, starting a new session after over 30 minutes of inactivity."""
    job = Job.scratch(spark, "page_view_sessions")
    return jobs.keep_sessions(PAGE_VIEWS.stream_in(spark, data_dir), job)


def page_view_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page in one-hour windows that slide every 15 minutes."""
    job = Job.scratch(spark, "page_view_sliding_counts")
    return jobs.count_recent_views(PAGE_VIEWS.stream_in(spark, data_dir), job).read()


def page_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct users per page from stored daily HyperLogLog sketches."""
    path = new_scratch_path(spark, "daily_audience")
    sketches = views.daily_audience(_read_views(spark, data_dir))
    sketches.write.parquet(path)
    stored_sketches = spark.read.schema(sketches.schema).parquet(path)
    periods = explode(array(col("view_date").cast("string"), lit("all")))
    return views.estimate_audience(
        stored_sketches.withColumn("period", periods), col("period")
    )


def page_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank from the observed page transitions."""
    return views.compute_page_rank(_read_views(spark, data_dir))


def _read_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.decode_views(PAGE_VIEWS.read_in(spark, data_dir))
