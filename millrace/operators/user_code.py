"""Apply user-defined Python functions to messages. Prefer column expressions where possible."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.ordered import BUCKET_COL, RangeBuckets

ROWS_PER_BATCH = 10_000


def flat_map(
    df: DataFrame,
    func: Callable[[Any], Iterable[tuple]],
    result_schema: str,
    *,
    value: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Emit one row per tuple that ``func`` yields for a row's value, in batch or streaming mode.

    Each output row includes the ``keep`` columns of its input row and a 0-based ``result_no``.
    """
    input_df = df.select(*keep, col(value).alias("_value"))
    schema = StructType(list(input_df.schema)[:-1]).add("result_no", "integer")

    def flat_map_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for *passthrough, input_value in records:
            for index, result in enumerate(func(input_value)):
                yield (*passthrough, index, *result)

    return _map_partitions(
        input_df,
        flat_map_partition,
        StructType([*schema, *StructType.fromDDL(result_schema)]),
    )


@dataclass(frozen=True)
class FoldSpec:
    """A per-key fold: the state schema, default state and update function ``step(state, value)``.

    States are tuples. The optional ``combine(earlier, later)`` merges the states of two consecutive
    message ranges, each folded from the default, which lets skewed keys be folded in parallel.
    Without it, a single task streams through a key's messages, holding only the state in memory.
    """

    schema: str
    default: tuple
    step: Callable[[tuple, Any], tuple]
    combine: Callable[[tuple, tuple], tuple] | None = None


def fold_by_key(
    df: DataFrame,
    fold_spec: FoldSpec,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    start: DataFrame | None = None,
) -> DataFrame:
    """Fold each key's rows in order and return its final state. ``start`` holds initial states."""
    state_type = StructType.fromDDL(fold_spec.schema)
    messages = df.select(*keys, *order, col(value).alias("_value"))
    input_df = messages.withColumns(
        {BUCKET_COL: lit(0), "_state": lit(None).cast(state_type)}
    )

    def to_fold_input(states: DataFrame) -> DataFrame:
        return states.select(
            *keys, BUCKET_COL, struct(*state_type.names).alias("_state")
        )

    if (
        fold_spec.combine is not None
        and (buckets := RangeBuckets.fit(messages, keys, order)).is_split
    ):
        skewed_df = buckets.numbered(input_df.where(buckets.in_large_key()))
        partial_states = to_fold_input(
            _fold_partial_states(skewed_df, fold_spec, [*keys, BUCKET_COL], order)
        )
        input_df = input_df.where(~buckets.in_large_key()).unionByName(
            partial_states, allowMissingColumns=True
        )
    if start is not None:
        initial_states = to_fold_input(start.withColumn(BUCKET_COL, lit(-1)))
        input_df = input_df.unionByName(initial_states, allowMissingColumns=True)
    return _fold_partial_states(input_df, fold_spec, keys, [BUCKET_COL, *order])


def _fold_partial_states(
    df: DataFrame, fold_spec: FoldSpec, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Fold each key's rows, each of which holds either a message or a partial state."""
    default = fold_spec.default
    step = fold_spec.step
    combine = fold_spec.combine

    def fold_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(records, itemgetter(slice(0, -2))):
            state = None
            for *_, state_struct, input_value in group:
                if state_struct is None:
                    state = step(
                        copy.deepcopy(default) if state is None else state, input_value
                    )
                else:
                    partial_state = tuple(state_struct.values())
                    state = (
                        partial_state
                        if state is None
                        else combine(state, partial_state)
                    )
            yield (*key, *state)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(fold_spec.schema)]
    )
    return _map_partitions(
        sorted_df.select(*keys, "_state", "_value"), fold_partition, schema
    )


def _map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through a tuple generator, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for results in batched(transform(records), ROWS_PER_BATCH):
            yield pa.record_batch(
                [list(column) for column in zip(*results)], schema=arrow_schema
            )

    return df.mapInArrow(transform_batches, schema)
