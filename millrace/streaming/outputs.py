"""Exactly-once Parquet sinks for ``foreachBatch``.

Each batch is written to a hidden staging directory and then renamed to ``batch=N``. Readers never
see a partial batch, and a batch replayed after a restart is skipped because its directory already
exists. As with Spark checkpoints, the file system must support atomic renames. Nothing is ever
overwritten.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from millrace.sources.files import StagingDirectory, Location
from millrace.sources.tables import batch_bytes

BATCH_COL = "batch"
METADATA_FILE = "_note.json"


class BatchLog:
    """An append-only directory of numbered batches that any Spark job can read as a table."""

    def __init__(
        self, folder: Location, schema: str | StructType, form: str = "parquet"
    ) -> None:
        self.folder = folder
        self.schema = _to_struct_type(schema)
        self.form = form

    def batch(self, batch_id: int) -> Location:
        """Return the directory of a batch."""
        return self.folder / f"{BATCH_COL}={batch_id}"

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return _list_batch_ids(self.folder)

    def last_id(self, before: int | None = None) -> int | None:
        """Return the latest batch ID, or the latest below ``before`` (usually without listing)."""
        if before is not None and self.batch(before - 1).exists():
            return before - 1
        return max(
            (n for n in self.batch_ids() if before is None or n < before), default=None
        )

    def append(self, df: DataFrame, batch_id: int, note: dict | None = None) -> None:
        """Commit the log's columns of ``df`` and optional metadata, unless the batch exists."""
        if not self.batch(batch_id).exists():
            self.commit(self.draft(df), batch_id, note)

    def draft(self, df: DataFrame) -> StagingDirectory:
        """Write rows to a hidden staging directory, to be committed or discarded later."""
        staging = StagingDirectory(self.folder)
        df.select(*self.schema.names).write.format(self.form).save(staging.folder.path)
        return staging

    def commit(
        self, staging: StagingDirectory, batch_id: int, note: dict | None = None
    ) -> None:
        """Commit a staging directory as ``batch_id``, which must not exist yet."""
        if note is not None:
            (staging.folder / METADATA_FILE).write_json(note)
        staging.commit(self.batch(batch_id))
        self._committed(batch_id, staging)

    def last_note(self, before: int | None = None) -> dict:
        """Return the latest batch's metadata, or an empty dict if there are no batches."""
        latest_id = self.last_id(before)
        return (
            {}
            if latest_id is None
            else (self.batch(latest_id) / METADATA_FILE).read_json()
        )

    def read(self) -> DataFrame:
        """Read all batches."""
        if not self.folder.exists():
            return _empty_dataframe(self.folder.spark, self.schema)
        reader = self.folder.spark.read.format(self.form).schema(self.schema)
        return reader.option("recursiveFileLookup", True).load(self.folder.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self.read_batches([batch_id]).drop(BATCH_COL)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        schema = StructType(list(self.schema)).add(BATCH_COL, "long")
        if not batch_ids:
            return _empty_dataframe(self.folder.spark, schema)
        reader = self.folder.spark.read.format(self.form).schema(schema)
        paths = [f"{self.folder.path}/{BATCH_COL}={batch_id}" for batch_id in batch_ids]
        return reader.option("basePath", self.folder.path).load(paths)

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream the log. With ``in_order``, a log batch is never split across micro-batches."""
        self.folder.make_folder()
        reader = self.folder.spark.readStream.format(self.form).schema(self.schema)
        if not in_order:
            reader = reader.option("maxBytesPerTrigger", batch_bytes(self.folder.spark))
        return reader.option("recursiveFileLookup", True).load(self.folder.path)

    def _committed(self, batch_id: int, staging: StagingDirectory) -> None:
        """Hook called once for each batch committed by this instance."""


class RollingLog(BatchLog):
    """A log whose superseded batches can be deleted to bound its size while a job runs."""

    def __init__(
        self, folder: Location, schema: str | StructType, grace: timedelta
    ) -> None:
        super().__init__(folder, schema)
        self._grace_s = grace.total_seconds()
        self._written: dict[int, StagingDirectory] = {}
        self._released_at: dict[int, float] = {}

    def keep_only(self, retained_ids: Collection[int]) -> None:
        """Delete this run's older batches that are not retained, after their grace period."""
        now = time.monotonic()
        latest_id = max(retained_ids)
        for batch_id in [
            n for n in self._written if n < latest_id and n not in retained_ids
        ]:
            if now - self._released_at.setdefault(batch_id, now) >= self._grace_s:
                self._written.pop(batch_id).discard()
                del self._released_at[batch_id]

    def _committed(self, batch_id: int, staging: StagingDirectory) -> None:
        self._written[batch_id] = staging


class BatchStateStore:
    """Job-managed state, carried from each batch to the next as a full snapshot."""

    def __init__(self, folder: Location, schema: str | StructType) -> None:
        self._log = RollingLog(folder, schema, grace=timedelta(0))

    def store(self, df: DataFrame, batch_id: int) -> None:
        """Save the state after a batch, retaining the previous snapshot in case of a replay."""
        self._log.append(df, batch_id)
        self._log.keep_only({self._log.last_id(before=batch_id), batch_id} - {None})

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the latest before a given batch; empty if there is none."""
        latest_id = self._log.last_id(before)
        return self._log.read_batches([] if latest_id is None else [latest_id]).drop(
            BATCH_COL
        )


class PartitionedTable:
    """A Parquet table partitioned by a single column, such as a topic or a date."""

    def __init__(self, folder: Location, schema: str | StructType, column: str) -> None:
        self.folder = folder
        self.schema = _to_struct_type(schema)
        self.column = column

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch one partition at a time. A replay fills in any missing partitions."""
        staging = self._draft(df)
        for partition in self._divisions(staging.folder):
            target = self.folder / f"{partition}/{BATCH_COL}={batch_id}"
            if not target.exists():
                (staging.folder / partition).rename(target)
        staging.discard()

    def replace(self, df: DataFrame, dates: Collection[date] | None = None) -> None:
        """Overwrite the given date partitions, or the whole table if ``dates`` is None.

        A date with no rows has its partition removed. Replaced data is moved to ``_replaced``,
        which Spark readers ignore, so a rerun can be rolled back. If interrupted, run it again.
        """
        if dates is not None:
            df = df.filter(col(self.column).isin(list(dates)))
        staging = self._draft(df)
        backup_dir = self.folder / f"_replaced/{uuid.uuid4().hex}"
        staged_partitions = self._divisions(staging.folder)
        all_partitions = {*staged_partitions, *self._divisions(self.folder)}
        for partition in (
            all_partitions
            if dates is None
            else {f"{self.column}={day}" for day in dates}
        ):
            if (self.folder / partition).exists():
                (self.folder / partition).rename(backup_dir / partition)
            if partition in staged_partitions:
                (staging.folder / partition).rename(
                    self.folder / f"{partition}/{BATCH_COL}=0"
                )
        staging.discard()

    def read(self) -> DataFrame:
        """Read all partitions."""
        if not self._divisions(self.folder):
            return _empty_dataframe(self.folder.spark, self.schema)
        df = self.folder.spark.read.schema(self.schema).parquet(self.folder.path)
        return df.select(*self.schema.names)

    def _draft(self, df: DataFrame) -> StagingDirectory:
        staging = StagingDirectory(self.folder)
        df.select(*self.schema.names).write.partitionBy(self.column).parquet(
            staging.folder.path
        )
        return staging

    def _divisions(self, folder: Location) -> list[str]:
        return [
            name for name in folder.children() if name.startswith(f"{self.column}=")
        ]


def _list_batch_ids(folder: Location) -> list[int]:
    prefix = f"{BATCH_COL}="
    return sorted(
        int(name[len(prefix) :])
        for name in folder.children()
        if name.startswith(prefix)
    )


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty and can prune from joins and unions."""
    null_struct = lit(None).cast(schema.toNullable())
    return spark.range(0).select(null_struct.alias("row")).select("row.*").limit(0)
