"""Deduplicate passages across a corpus using sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from millrace.llm.columns import let, row_key, hash128, with_struct_fields
from millrace.llm.staging import join_as_struct

# Characters trimmed from both ends of a line before comparison.
TRIM_CHARS = " \t\r"


def remove_duplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove all but the first occurrence of each sequence of ``window`` lines from ``text``.

    Occurrences are ordered by ``doc_id`` and then line position, so duplicates within a document
    are removed too. Blank lines do not count toward a window and are removed only when inside a
    removed one. All other text is preserved. Adds ``n_lines`` and ``n_removed``.

    A null text stays null with zero lines, and a text shorter than one window is unchanged. Null
    ids sort last, and different texts with the same id are ordered by hash. Duplicate rows are
    treated as one document, so they all get the same result.
    """
    marked_docs, temp_col, result = _mark_duplicate_lines(docs, window)
    return with_struct_fields(marked_docs, result).drop(temp_col)


def deduplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate lines and drop documents left blank as a result, without adding columns."""
    marked_docs, temp_col, result = _mark_duplicate_lines(docs, window)
    deduped = col(temp_col)
    return (
        with_struct_fields(marked_docs, struct(result.alias(temp_col)))
        .filter((deduped["n_removed"] == 0) | deduped["text"].rlike(r"\S"))
        .withColumn("text", deduped["text"])
        .drop(temp_col)
    )


def _mark_duplicate_lines(
    docs: DataFrame, window: int
) -> tuple[DataFrame, str, Column]:
    """Return the documents with a temporary column, that column's name, and the result expression.

    Only first occurrences are joined back to their documents; every other window is a duplicate.
    This avoids skew: a very common window costs one row per task and is never a join key.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    lines = split("text", "\n")
    hashes = let(
        _non_blank_lines(lines), lambda non_blank: _window_hashes(non_blank, window)
    )
    sort_key = struct(isnull("doc_id"), "doc_id", "key", "number")
    first_occurrences = (
        docs.select("doc_id", "text", row_key().alias("key"))
        .select("doc_id", "key", posexplode(hashes).alias("number", "hash"))
        .groupBy("hash")
        .agg(F.min(sort_key).alias("first"))
        .groupBy("first.key")
        .agg(collect_list("first.number").alias("numbers"))
    )
    joined, temp_col = join_as_struct(
        docs, row_key(), first_occurrences.hint("shuffle_hash")
    )
    first_indices = coalesce(col(temp_col)["numbers"], array().cast("array<int>"))
    result = let(
        lines,
        lambda bound: _remove_spans(
            bound, _duplicate_spans(bound, first_indices, window)
        ),
    )
    return joined, temp_col, result


def _non_blank_lines(lines: Column) -> Column:
    """Return the index (``place``) and trimmed text (``line``) of every non-blank line."""

    def to_indexed_line(line: Column, index: Column) -> Column:
        return struct(index.alias("place"), btrim(line, lit(TRIM_CHARS)).alias("line"))

    return F.filter(
        transform(lines, to_indexed_line), lambda entry: entry["line"] != ""
    )


def _window_indices(non_blank: Column, window: int) -> Column:
    last = size(non_blank) - window
    return when(last >= 0, sequence(lit(0), last)).otherwise(array().cast("array<int>"))


def _window_hashes(non_blank: Column, window: int) -> Column:
    return transform(
        _window_indices(non_blank, window),
        lambda i: hash128(*(non_blank[i + offset]["line"] for offset in range(window))),
    )


def _duplicate_spans(lines: Column, first_indices: Column, window: int) -> Column:
    """Return the line range ``[start, end)`` of each window that is not a first occurrence."""

    def build_spans(non_blank: Column) -> Column:
        return transform(
            array_except(_window_indices(non_blank, window), first_indices),
            lambda i: struct(
                non_blank[i]["place"].alias("start"),
                (non_blank[i + window - 1]["place"] + 1).alias("end"),
            ),
        )

    return let(_non_blank_lines(lines), build_spans)


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Remove sorted, possibly overlapping line spans and return the text with its line counts."""

    def get_remaining_lines(removed_spans: Column) -> Column:
        def get_gap_before(span_index: Column) -> Column:
            start = coalesce(get(removed_spans, span_index - 1)["end"], lit(0))
            end = coalesce(get(removed_spans, span_index)["start"], size(lines))
            gap = transform(sequence(start, end - 1), lambda i: lines[i])
            return when(end > start, gap).otherwise(array().cast("array<string>"))

        return flatten(transform(sequence(lit(0), size(removed_spans)), get_gap_before))

    def build_result(remaining_lines: Column) -> Column:
        n_lines = coalesce(array_size(lines), lit(0)).cast("long")
        deduped_text = when(
            size(remaining_lines) < n_lines, array_join(remaining_lines, "\n")
        )
        return struct(
            coalesce(deduped_text, "text").alias("text"),
            n_lines.alias("n_lines"),
            (n_lines - size(remaining_lines)).alias("n_removed"),
        )

    return let(let(spans, get_remaining_lines), build_result)
