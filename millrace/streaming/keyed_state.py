"""Durable per-key state: queryable running counts and user-defined folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from millrace.operators.user_code import FoldSpec, fold_by_key
from millrace.session import compute
from millrace.streaming.job import Job, Step
from millrace.streaming.upserts import KeyedTable

KEY_COUNTS_STEP = "key_counts"


def count_by_key(df: DataFrame, job: Job, *keys: str) -> None:
    """Maintain a running count per key in Spark's state store, without writing any output."""
    counts_df = df.groupBy(*keys).count()
    job.run(
        [
            Step(
                KEY_COUNTS_STEP,
                counts_df,
                lambda batch_df, _: compute(batch_df),
                mode="update",
            )
        ]
    )


def read_saved_counts(job: Job, step_name: str = KEY_COUNTS_STEP) -> DataFrame:
    """Read each key and its count ``n`` from a counting step's checkpoint, without modifying it."""
    # The reader needs the state store coordinator, which starts on first access to `streams`.
    _ = job.spark.streams
    state_df = job.spark.read.format("statestore").load(job.checkpoint(step_name))
    return state_df.select("key.*", col("value.count").alias("n"))


def fold_stream(
    df: DataFrame,
    job: Job,
    fold: FoldSpec,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
) -> KeyedTable:
    """Fold a stream by key and upsert the states into a table. Batches must arrive in ``order``.

    ``applyInPandasWithState`` passes a key's rows unsorted, so it would have to buffer them all.
    Here Spark sorts them, spilling if necessary, and the fold function receives one at a time.
    """
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(fold.schema)])
    state_table = job.table("states", schema, keys)

    def update_state(batch_df: DataFrame, batch_id: int) -> None:
        def filter_to_batch_keys(state_df: DataFrame) -> DataFrame:
            keys_df = batch_df.select(*keys).distinct()
            join_condition = [state_df[key].eqNullSafe(keys_df[key]) for key in keys]
            return state_df.join(keys_df, join_condition, "left_semi")

        prior_df = state_table.read(before=batch_id, prune=filter_to_batch_keys)
        updated_df = fold_by_key(
            batch_df, fold, keys=keys, order=order, value=value, start=prior_df
        )
        state_table.upsert(updated_df, batch_id)

    job.run([job.ordered("states", df, order[0], update_state)])
    return state_table
