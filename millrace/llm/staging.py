"""Helpers to materialize, sample and join the intermediate results of corpus-wide operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

from millrace.llm.columns import temp_column_name, sanitize_utf8
from millrace.operators.joins import broadcast_if_small
from millrace.session import configured, materialize_measured

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
RANK_BINS = 200


def store(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame to shared storage and return it with its ``count`` and other aggregates.

    The stored data survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    with configured(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_measured(df, count=count("*"), **aggregates)


def materialize_for_join(df: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Materialize one side of a join, to be broadcast if small enough and shuffled otherwise.

    ``row_bytes`` is the total size of a row's variable-width columns.
    """
    variable_bytes = lit(0) if row_bytes is None else row_bytes
    materialized_df, metrics = store(df, size=zeroifnull(F.sum(variable_bytes)))
    return broadcast_if_small(materialized_df, metrics["count"], metrics["size"])


def join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``lookup_df`` (unique per ``key``) as a struct column; return the result and column name."""
    key_name = temp_column_name()
    struct_name = temp_column_name()
    fields = struct(*(column for column in lookup_df.columns if column != "key"))
    lookup_df = lookup_df.select(col("key").alias(key_name), fields.alias(struct_name))
    return (
        df.withColumn(key_name, key).join(lookup_df, key_name, how).drop(key_name),
        struct_name,
    )


def sample_per_label(
    docs: DataFrame, size: int, labels: DataFrame | None = None
) -> DataFrame:
    """Sample up to ``size`` distinct texts per ``label``, with their sampling hash in ``draw``.

    The label comes from ``docs``, or from ``labels`` joined on ``doc_id``. Sampling is hash-based,
    so neither duplicates nor partitioning affect the result. Only hashes are joined, and only the
    smallest ones are ranked, using one window partition per bin.
    """
    sample_hash = xxhash64(lit("sample"), "text").alias("draw")
    docs = docs.filter(col("text").isNotNull())
    if labels is None:
        hashes_df = docs.select("label", sample_hash)
    else:
        hashes_df = docs.select("doc_id", sample_hash).join(
            labels.select("doc_id", "label"), "doc_id"
        )
    hashes_df, _ = store(hashes_df.select("label", "draw").dropna().distinct())
    label_bytes = octet_length(col("label").cast("string"))
    fraction = least((2 * size + 50) / count("*"), lit(1.0)).alias("share")
    binned_df = (
        hashes_df.join(
            materialize_for_join(hashes_df.groupBy("label").agg(fraction), label_bytes),
            "label",
        )
        .withColumn(
            "bin", floor((col("draw") / 2.0**64 + 0.5) / col("share") * RANK_BINS)
        )
        .filter(col("bin") <= RANK_BINS)
    )
    bin_offset = F.sum("count").over(Window.partitionBy("label").orderBy("bin")) - col(
        "count"
    )
    bins_df = (
        binned_df.groupBy("label", "bin").count().withColumn("earlier", bin_offset)
    )
    rank_in_bin = row_number().over(Window.partitionBy("label", "bin").orderBy("draw"))
    ranked_df = binned_df.join(bins_df, ["label", "bin"]).withColumn(
        "rank", col("earlier") + rank_in_bin
    )
    selected_df = ranked_df.filter(col("rank") <= size).select("label", "draw")
    sample_df = docs.select("text", sample_hash).join(
        materialize_for_join(selected_df, label_bytes), "draw"
    )
    return sample_df.select("label", sanitize_utf8(), "draw").distinct()
