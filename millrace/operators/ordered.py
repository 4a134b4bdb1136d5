"""Ordered per-key window operations that stay parallel under key skew.

A Spark window sends all rows of a key to one task. ``RangeBuckets`` splits each skewed key into
buckets of consecutive rows, evaluates the window per bucket, and gives each bucket what it needs
from the preceding ones: their totals (``running``) or their last few rows (``trailing``). Bucket
boundaries are sampled, but results are exact for any boundaries. Without skewed keys, the plan is
a plain window.

Duplicates of a row always fall in the same bucket. When an operation deduplicates, skewed keys are
therefore deduplicated by a separate aggregation before being shuffled to their buckets.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add, and_, itemgetter, mul

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    from_json,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from millrace.functions.literals import collection_literal
from millrace.session import materialize_with_count, get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.millrace.minSliceRows"
DEFAULT_MIN_BUCKET_ROWS = 20_000
BUCKETS_PER_TASK = 4
SAMPLED_ROWS_PER_BUCKET = 32

BUCKET_COL = "_slice"

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of a key's rows up to the current one. Nulls are skipped."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    positional: bool = False
    frame_end: int = Window.currentRow

    def before(self) -> RunningAggregate:
        """Return the same aggregate, excluding the current row."""
        return replace(self, frame_end=-1)

    def overall(self) -> RunningAggregate:
        """Return the same aggregate over all rows of the key, including later ones."""
        return replace(self, frame_end=Window.unboundedFollowing)

    def carried(self, bucket_totals: Column, bucket_window: WindowSpec) -> Column:
        """Return the carry-in: the aggregate of preceding buckets, or of all for ``overall``."""
        is_overall = self.frame_end == Window.unboundedFollowing
        return self.aggregate(bucket_totals).over(
            _cumulative_window(bucket_window, self.frame_end if is_overall else -1)
        )

    def completed(self, carry_in: Column, partial: Column) -> Column:
        """Combine a bucket's carry-in and its partial aggregate into the key-level result."""
        if self.frame_end == Window.unboundedFollowing:
            return coalesce(carry_in, partial)
        return coalesce(self.combine(carry_in, partial), partial, carry_in)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum."""
    return RunningAggregate(value, F.sum, add)


def running_count() -> RunningAggregate:
    """Return the 1-based row number."""
    return running_sum(lit(1))


def running_product(value: Column) -> RunningAggregate:
    """Return the cumulative product."""
    return RunningAggregate(value, product, mul)


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum."""
    return RunningAggregate(value, F.max, greatest)


def last_seen(value: Column) -> RunningAggregate:
    """Return the most recent non-null value."""
    return RunningAggregate(
        value,
        lambda v: last(v, ignorenulls=True),
        lambda _, later: later,
        positional=True,
    )


def greatest_revisions(
    df: DataFrame, keys: Sequence[str], revision_col: str
) -> DataFrame:
    """Return the row with the highest revision for each key. Tied rows must be duplicates."""
    # One max_by per numeric column allows hash aggregation; a struct would force a sort.
    latest_cols = [
        max_by(name, revision_col).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*latest_cols)


def hash_keys(keys: Sequence[str]) -> Column:
    """Return a fixed-width hash of the key columns."""
    return xxhash64(*keys) if keys else lit(0).cast("long")


@dataclass(frozen=True)
class RangeBuckets:
    """Range boundaries that split the skewed keys of a table ordered by ``order`` within ``keys``.

    There are at most about ``BUCKETS_PER_TASK`` boundaries per shuffle partition, regardless of
    table size, which bounds everything collected or broadcast here. A boundary is a key hash and
    a position in the sort order; ``cuts`` holds the boundaries in ascending order, as JSON.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[str, ...] = ()
    cut_type: StructType | None = None
    cut_hashes: tuple[int, ...] = ()
    subkeys: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
        row_weight: int = 1,
    ) -> RangeBuckets:
        """Sample boundaries from the data, or from a cheaper table with similar keys and order.

        Pass ``row_count`` if it is already known. ``row_weight`` is the cost of a row relative to
        a narrow one, and divides the minimum bucket size for wide rows such as whole documents.
        """
        spark = df.sparkSession
        unsplit = cls(tuple(keys), tuple(order))
        row_count = df.count() if row_count is None else row_count
        min_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_BUCKET_ROWS))
        )
        bucket_rows = max(
            -(-min_rows // row_weight),
            row_count // (BUCKETS_PER_TASK * get_shuffle_partitions(spark)),
        )
        if row_count <= bucket_rows:
            return unsplit
        stride = min(SAMPLED_ROWS_PER_BUCKET, bucket_rows)
        sample = df.select(*keys, *order).sample(stride / bucket_rows, seed=0)
        sample = sample.select(hash_keys(keys).alias("_hash"), *order)
        rank = row_number().over(Window.partitionBy("_hash").orderBy(*order))
        boundary_json = to_json(
            struct("*"), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
        )
        boundaries = (
            sample.select("_hash", boundary_json.alias("cut"), rank.alias("rank"))
            .filter(col("rank") % stride == 0)
            .collect()
        )
        boundaries.sort(key=itemgetter("_hash", "rank"))
        return replace(
            unsplit,
            cuts=tuple(row["cut"] for row in boundaries),
            cut_type=sample.schema.toNullable(),
            cut_hashes=tuple(row["_hash"] for row in boundaries),
        )

    @classmethod
    def stage(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[DataFrame, RangeBuckets]:
        """Materialize a DataFrame that is expensive to recompute, and fit buckets to it."""
        materialized_df, row_count = materialize_with_count(df)
        return materialized_df, cls.fit(materialized_df, keys, order, row_count)

    @property
    def is_split(self) -> bool:
        """Whether any key was large enough to split into buckets."""
        return bool(self.cuts)

    def within(self, *subkeys: str) -> RangeBuckets:
        """Reuse the boundaries for windows also partitioned by a small, fixed set of subkeys."""
        return replace(self, subkeys=subkeys)

    def refit(self, df: DataFrame) -> tuple[DataFrame, RangeBuckets]:
        """Refit buckets to the output of an earlier pass, in which a key may no longer be skewed.

        If any key was split, the DataFrame is materialized, as the next pass might read it twice.
        """
        if not self.is_split:
            return df, self
        materialized_df, buckets = RangeBuckets.stage(df, self.keys, self.order)
        return materialized_df, buckets.within(*self.subkeys)

    def in_large_key(self) -> Column:
        """Return a predicate for rows whose key is split into buckets."""
        return hash_keys(self.keys).isin(*dict.fromkeys(self.cut_hashes))

    def slice_count(self) -> Column:
        """Return the number of buckets for a row's key."""
        counts_by_hash = collection_literal(Counter(self.cut_hashes), "map<string,int>")
        num_boundaries = when(
            self.in_large_key(), counts_by_hash[hash_keys(self.keys).cast("string")]
        )
        return zeroifnull(num_boundaries) + 1

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET_COL``, a bucket ID that is non-decreasing in each key's sort order.

        The binary search is unrolled into one projection per step, as a loop would be interpreted.
        """
        position = struct(hash_keys(self.keys), *self.order).cast(self.cut_type)
        df = df.withColumns(
            {"_at": when(self.in_large_key(), position), BUCKET_COL: lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = get(
                from_json(lit(f"[{pivots}]"), ArrayType(self.cut_type)), BUCKET_COL
            )
            in_upper_half = when(col("_at") >= pivot, 1).otherwise(0)
            df = df.withColumn(BUCKET_COL, 2 * col(BUCKET_COL) + in_upper_half)
        return df.drop("_at")

    def running(
        self,
        df: DataFrame,
        *,
        reverse: bool = False,
        distinct: bool = False,
        **aggregates: RunningAggregate,
    ) -> DataFrame:
        """Add running aggregates per key, in ascending order or descending with ``reverse``.

        With ``distinct``, rows are deduplicated before aggregating, reusing the window's shuffle.
        """
        group_cols = [*self.keys, *self.subkeys]
        sort_fn = desc if reverse else asc
        partition_cols = [*group_cols, BUCKET_COL] if self.is_split else group_cols
        if self.is_split:
            skewed_df = df.filter(self.in_large_key())
            if distinct:
                skewed_df = skewed_df.distinct()
                df = df.filter(~self.in_large_key()).unionByName(skewed_df)
            df = self.numbered(df)
            skewed_df = self.numbered(skewed_df)
        if distinct:
            df = df.repartition(*partition_cols).distinct()
        window = Window.partitionBy(*partition_cols).orderBy(*map(sort_fn, self.order))
        windowed_df = df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    _cumulative_window(window, agg.frame_end)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.is_split:
            return windowed_df

        bucket_window = Window.partitionBy(*group_cols).orderBy(sort_fn(BUCKET_COL))
        carry_cols = [
            agg.carried(col(name), bucket_window).alias(name)
            for name, agg in aggregates.items()
        ]
        carry_df = (
            skewed_df.groupBy(*group_cols, BUCKET_COL)
            .agg(
                *[
                    self._slice_total(agg, reverse).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .select(struct(*group_cols, BUCKET_COL, *carry_cols).alias("_carry"))
        )
        join_conditions = [
            col(name).eqNullSafe(col("_carry")[name])
            for name in [*group_cols, BUCKET_COL]
        ]
        result_cols = {
            name: agg.completed(col("_carry")[name], col(name))
            for name, agg in aggregates.items()
        }
        return (
            windowed_df.join(broadcast(carry_df), reduce(and_, join_conditions), "left")
            .withColumns(result_cols)
            .drop("_carry", BUCKET_COL)
        )

    def trailing(
        self,
        df: DataFrame,
        lookback: int,
        transform: WindowTransform,
        revision_col: str | None = None,
    ) -> DataFrame:
        """Apply a window transform that reads at most ``lookback`` preceding rows.

        ``transform`` takes the DataFrame and its ordered window, and adds columns. The sort order
        must be unique within a key unless ``revision_col`` is given, in which case ties are
        deduplicated to the highest revision, reusing the window's shuffle.
        """
        group_cols = [*self.keys, *self.subkeys]
        if self.is_split:
            group_cols.append(BUCKET_COL)
            df = self._padded(df, lookback, revision_col)
        if revision_col is not None:
            df = greatest_revisions(
                df.repartition(*group_cols), [*group_cols, *self.order], revision_col
            )
        result_df = transform(df, Window.partitionBy(*group_cols).orderBy(*self.order))
        if not self.is_split:
            return result_df
        return result_df.filter(~col("_borrowed")).drop("_borrowed", BUCKET_COL)

    def _padded(
        self, df: DataFrame, lookback: int, revision_col: str | None
    ) -> DataFrame:
        """Assign buckets and pad each with copies of its preceding rows, flagged ``_borrowed``."""
        group_cols = [*self.keys, *self.subkeys]
        skewed_df = df.filter(self.in_large_key())
        if revision_col is not None:
            skewed_df = greatest_revisions(
                skewed_df, [*group_cols, *self.order], revision_col
            )
            df = df.filter(~self.in_large_key()).unionByName(skewed_df)
        key_window = Window.partitionBy(*group_cols)
        reverse_window = Window.partitionBy(*group_cols, BUCKET_COL).orderBy(
            *map(desc, self.order)
        )
        # The lookback can span short buckets, so a row may be copied into several later ones.
        last_target_bucket = coalesce(
            lead(BUCKET_COL, lookback).over(key_window.orderBy(*self.order)),
            F.max(BUCKET_COL).over(key_window),
        )
        overlap_df = (
            self.numbered(skewed_df)
            .withColumn("_from_end", row_number().over(reverse_window))
            .filter(col("_from_end") <= lookback)
            .withColumn("_until", last_target_bucket)
            .filter(col("_until") > col(BUCKET_COL))
            .withColumn(
                BUCKET_COL, explode(sequence(col(BUCKET_COL) + 1, col("_until")))
            )
            .select(*df.columns, BUCKET_COL, lit(True).alias("_borrowed"))
        )
        return (
            self.numbered(df)
            .withColumn("_borrowed", lit(False))
            .unionByName(overlap_df)
        )

    def _slice_total(self, agg: RunningAggregate, reverse: bool) -> Column:
        if not agg.positional:
            return agg.aggregate(agg.value)
        position = when(agg.value.isNotNull(), struct(*self.order))
        return (min_by if reverse else max_by)(agg.value, position)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
