"""Spark session defaults and helpers for storing intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "millrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a SparkSession with the recommended settings. Job results do not depend on them."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs all of its tasks on this machine."""
    return spark.sparkContext.master.startswith("local")


def cores(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before any adaptive coalescing."""
    aqe_initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_settings_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session settings whose keys start with ``prefix``, with the prefix removed."""
    settings = spark.conf.getAll.items()
    return {
        key.removeprefix(prefix): value
        for key, value in settings
        if key.startswith(prefix)
    }


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. On a cluster that would lose
    data with the first lost machine, so it is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="millrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def compute(rows: DataFrame) -> None:
    """Evaluate a DataFrame with the noop sink for side effects such as streaming state updates."""
    rows.write.format("noop").mode("append").save()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    metric_columns = [column.alias(name) for name, column in aggregates.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    materialized_df, metrics = materialize_measured(rows, rows_stored=count("*"))
    return materialized_df, metrics["rows_stored"]


def drop_size_estimate(materialized_df: DataFrame) -> DataFrame:
    """Return a materialized DataFrame without the size estimate from its original plan.

    A checkpoint preserves the estimate, and a join multiplies the estimates of its inputs.
    Iterative self-joins therefore double its digit count on every iteration, until planning takes
    longer than execution. Equivalent to ``createDataFrame(df.rdd)`` without the Python round trip.
    """
    spark = materialized_df.sparkSession
    jdf = materialized_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside the block and restore them on exit."""
    current = {name: spark.conf.get(name, None) for name in settings}
    to_restore = {
        name: value for name, value in current.items() if value != settings[name]
    }
    for name in to_restore:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in to_restore.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse inside the block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
