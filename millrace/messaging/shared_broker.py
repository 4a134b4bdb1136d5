"""Run the earthquake, price bar and order producers on a shared broker."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from millrace.market import jobs as market_jobs
from millrace.market.orders import ORDER_PARTITIONS
from millrace.quakes import jobs as quake_jobs
from millrace.sources.topics import Topic, republish
from millrace.streaming.job import Job, Step


def publish_all(
    quake_polls: DataFrame, bar_polls: DataFrame, orders: DataFrame, job: Job
) -> list[Topic]:
    """Publish three streams to the job's topics ``quakes``, ``bars`` and ``orders``.

    Each producer quarantines its rejected records in its own directory under the job's target.
    """
    quakes_topic = job.topic("quakes", quake_jobs.TOPIC_PARTITIONS)
    bars_topic = job.topic("bars", market_jobs.BAR_PARTITIONS)
    orders_topic = job.topic("orders", ORDER_PARTITIONS)

    def build_producer_job(name: str) -> Job:
        return replace(job, target=f"{job.target}/{name}_producer")

    steps = [
        replace(
            quake_jobs.publishing(
                quake_polls, build_producer_job("quakes"), quakes_topic
            ),
            name="quakes",
        ),
        replace(
            market_jobs.build_publish_step(
                bar_polls, build_producer_job("bars"), bars_topic
            ),
            name="bars",
        ),
        Step(
            "orders",
            orders,
            lambda batch_df, batch_id: republish(batch_df, orders_topic, batch_id),
        ),
    ]
    job.run(steps)
    return [quakes_topic, bars_topic, orders_topic]


def describe_topics(topics: list[Topic]) -> DataFrame:
    """List every partition of the given topics, including empty ones, with its end offset."""
    return reduce(DataFrame.unionByName, map(_describe_partitions, topics))


def _describe_partitions(topic: Topic) -> DataFrame:
    messages = topic.read().select("partition_no", "msg_offset")
    all_partitions_df = messages.sparkSession.range(topic.partitions).toDF(
        "partition_no"
    )
    return (
        messages.unionByName(all_partitions_df, allowMissingColumns=True)
        .groupBy(lit(topic.name).alias("topic"), "partition_no")
        .agg(count("msg_offset").alias("messages"), F.max("msg_offset").alias("last"))
        .select(
            "topic",
            "partition_no",
            lit(topic.partitions).cast("long").alias("partition_count"),
            F.sum("messages").over(Window.partitionBy("topic")).alias("topic_messages"),
            zeroifnull(col("last") + 1).alias("end_offset"),
        )
    )
