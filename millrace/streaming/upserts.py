"""Tables updated incrementally by a stream, at a cost that scales with batch size, not table size.

Plain Parquet can't be updated in place, so each batch writes a new part and lists the live parts
in its commit metadata. Once enough similarly sized parts accumulate, the next batch compacts them,
so both the part count and the write amplification grow only logarithmically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by
from pyspark.sql.types import StructType

from millrace.operators.joins import broadcast_if_small
from millrace.session import materialize_with_count
from millrace.sources.files import Location
from millrace.streaming.outputs import BATCH_COL, RollingLog

Transform = Callable[[DataFrame], DataFrame]

PARTS_PER_MERGE = 7

# How long compacted parts are retained for queries that are still reading them.
READER_GRACE = timedelta(hours=1)


class _TableManifest:
    """Tracks and compacts the live parts of a stored table."""

    def __init__(
        self, folder: Location, schema: str | StructType, grace: timedelta
    ) -> None:
        self._log = RollingLog(folder, schema, grace)
        self.columns = self._log.schema.names

    def superseded(self) -> list[str]:
        """Return the directories no longer needed by new readers or a replay of the last batch.

        Each run eventually deletes its own superseded directories. The table's owner must clean up
        those left by earlier runs.
        """
        batch_ids = self._log.batch_ids()
        required_ids = (
            {*self._live(), *self._live(before=batch_ids[-1])} if batch_ids else set()
        )
        return [
            self._log.batch(batch_id).path
            for batch_id in batch_ids
            if batch_id not in required_ids
        ]

    def _live(self, before: int | None = None) -> list[int]:
        return self._log.last_note(before).get("parts", [])

    def _add(
        self, df: DataFrame, batch_id: int, merge: Transform, **metadata: object
    ) -> None:
        live_parts = self._live(before=batch_id)
        parts_to_compact = self._ripe(live_parts)
        if parts_to_compact:
            batch_df = df.select(*self.columns, lit(batch_id).alias(BATCH_COL))
            df = merge(batch_df.unionByName(self._log.read_batches(parts_to_compact)))
        retained_parts = [part for part in live_parts if part not in parts_to_compact]
        self._log.append(
            df, batch_id, note={"parts": [*retained_parts, batch_id], **metadata}
        )
        self._log.keep_only({*live_parts, batch_id})

    def _ripe(self, live_parts: list[int]) -> list[int]:
        """Return the parts to compact, or an empty list if there are too few.

        Parts are selected newest first, stopping at one over twice the total size selected so far.
        """
        candidates, total_bytes = [], 0
        for part in reversed(live_parts):
            part_bytes = self._log.batch(part).size()
            if candidates and part_bytes > 2 * total_bytes:
                break
            candidates.append(part)
            total_bytes += part_bytes
        return candidates if len(candidates) >= PARTS_PER_MERGE else []


class KeyedTable(_TableManifest):
    """A table with one row per key.

    By default an upsert replaces a key's row. ``combine`` overrides this with any associative
    reduction of a key's rows, such as a sum or "highest revision". Rows whose ``deleted`` column
    is true are stored as tombstones and hidden from readers.
    """

    def __init__(
        self,
        folder: Location,
        schema: str | StructType,
        keys: Sequence[str],
        combine: Transform | None = None,
    ) -> None:
        super().__init__(folder, schema, READER_GRACE)
        self.keys = list(keys)
        self._combine = combine or self._newest

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge rows, at most one per key, into the table. Replaying a batch is a no-op."""
        self._add(changes_df, batch_id, self._combine)

    def read(
        self, before: int | None = None, prune: Transform | None = None
    ) -> DataFrame:
        """Return the current rows, or the rows as they were before batch ``before``.

        ``prune`` filters the stored rows before the reduction. If it keeps any row for a key, it
        must keep every row that can affect that key's result.
        """
        parts = self._live(before)
        df = self._log.read_batches(parts)
        if prune is not None and parts:
            df = prune(df)
        df = (self._combine(df) if len(parts) > 1 else df).select(*self.columns)
        return (
            df.filter(~col("deleted")).drop("deleted")
            if "deleted" in self.columns
            else df
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.columns if name not in self.keys]
        return df.groupBy(*self.keys).agg(
            *[max_by(name, BATCH_COL).alias(name) for name in value_cols]
        )


class HistoryTable(_TableManifest):
    """An append-only table clustered by a timestamp or numeric column.

    Rows are retained indefinitely so that arbitrarily late batches can look them up.
    """

    def __init__(
        self, folder: Location, schema: str | StructType, cluster_col: str
    ) -> None:
        super().__init__(folder, schema, grace=timedelta(0))
        self._column = cluster_col

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows. Replaying a batch is a no-op."""
        max_value = greatest(F.max(self._column), self._high_water(before=batch_id))
        [high_water] = df.agg(max_value.cast("string")).first()
        clustered_df = df.sortWithinPartitions(self._column)
        self._add(
            clustered_df,
            batch_id,
            lambda merged_df: merged_df.orderBy(self._column),
            high_water=high_water,
        )

    def unseen(self, df: DataFrame, before: int) -> DataFrame:
        """Drop rows seen in earlier batches, matching on the table's columns. Scans ``df`` twice.

        Rows above the high-water mark skip the lookup. The few remaining rows are looked up only
        within their own range, and are broadcast if small to avoid shuffling the history.
        """
        if not self._live(before):
            return df
        late_df = df.filter(col(self._column) <= self._high_water(before))
        late_df, late_count = materialize_with_count(
            late_df.select(*self.columns).distinct()
        )
        if not late_count:
            return df
        lookup_df = broadcast_if_small(late_df, late_count)
        duplicates_df = self.near(late_df, before).join(
            lookup_df, self.columns, "left_semi"
        )
        return df.join(
            broadcast_if_small(duplicates_df, late_count), self.columns, "left_anti"
        )

    def near(
        self, df: DataFrame, before: int, margin: timedelta | None = None
    ) -> DataFrame:
        """Return rows from earlier batches within the clustering column's range in ``df``.

        The range filter is pushed down to the Parquet scan, so a batch reads only the history it
        overlaps. ``margin`` widens the range at both ends.
        """
        parts = self._live(before)
        history_df = self._log.read_batches(parts).drop(BATCH_COL)
        if not parts:
            return history_df
        return history_df.filter(
            col(self._column).between(*get_column_bounds(df, self._column, margin))
        )

    def _high_water(self, before: int) -> Column:
        """Return the high-water mark of earlier batches as a literal, or null if there are none."""
        metadata = self._log.last_note(before)
        if "parts" in metadata and "high_water" not in metadata:
            return get_column_bounds(
                self._log.read_batches(metadata["parts"]), self._column
            )[1]
        return lit(metadata.get("high_water")).cast(
            self._log.schema[self._column].dataType
        )


def get_column_bounds(
    df: DataFrame, column: str, margin: timedelta | None = None
) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals, which are null if ``df`` is empty."""
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower, upper = (lit(bound).cast(df.schema[column].dataType) for bound in bounds)
    return (lower, upper) if margin is None else (lower - margin, upper + margin)
