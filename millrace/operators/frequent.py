"""Approximate the most frequent items (heavy hitters) of a stream with a fixed-size summary.

This is the Misra-Gries summary with the merge rule of Agarwal et al., "Mergeable Summaries"
(2012). With k counters it never overestimates and underestimates by at most total / (k + 1),
regardless of how the input is ordered or partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    col,
    collect_list,
    count,
    explode,
    inline,
    struct,
    when,
)

# The row whose item is null holds the exact total.
SUMMARY_SCHEMA = "item string, weight bigint"


def update_summary(
    summary: DataFrame, df: DataFrame, items: Column, num_counters: int
) -> DataFrame:
    """Merge the ``items`` array of every input row into the summary."""
    item, weight = col("item"), col("weight")
    weighted_items_df = (
        df.select(items.alias("_items"))
        .select(
            array_size("_items").alias("_size"),
            array_append("_items", None).alias("_all"),
        )
        .select(explode("_all").alias("item"), "_size")
        .select(item, when(item.isNull(), col("_size")).otherwise(1).alias("weight"))
    )
    top_items_df = (
        weighted_items_df.unionByName(summary)
        .groupBy(item)
        .agg(F.sum(weight).alias("weight"))
        .orderBy(weight.desc(), item.asc_nulls_first())
        .limit(num_counters + 2)
    )
    # Keep the total row plus `num_counters` items; decrement by the largest evicted item's weight.
    decrement = when(count("*") > num_counters + 1, F.min(weight)).otherwise(0)
    return (
        _with_global_aggregate(top_items_df, decrement.alias("_toll"))
        .select(
            item,
            (weight - when(item.isNull(), 0).otherwise(col("_toll"))).alias("weight"),
        )
        .filter(weight > 0)
    )


def frequent_items(
    summary: DataFrame, min_support: float, num_counters: int
) -> DataFrame:
    """Return all items whose share of the total is at least ``min_support``.

    The result may include false positives just below the threshold.
    """
    min_estimate = col("total") * (min_support - 1 / (num_counters + 1))
    return (
        _with_global_aggregate(summary, F.max("weight").alias("total"))
        .filter(col("item").isNotNull() & (col("weight") >= min_estimate))
        .select("item", col("weight").alias("estimate"), "total")
    )


def _with_global_aggregate(summary: DataFrame, aggregate: Column) -> DataFrame:
    """Add a global aggregate to each row. Collecting is safe because the summary size is bounded."""
    collected_df = summary.agg(
        collect_list(struct("item", "weight")).alias("_rows"), aggregate
    )
    return collected_df.select("*", inline("_rows")).drop("_rows")
