"""Process a large micro-batch in ascending chunks, for steps that require ordered input.

Spark can only limit a micro-batch at file granularity, and files written in parallel contain
interleaved rows. An order-dependent step therefore reads all available input. If that exceeds the
target batch size, it is range-partitioned into chunks stored with the job's state, and progress is
checkpointed after each chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    octet_length,
    spark_partition_id,
    zeroifnull,
)

from millrace.session import cores
from millrace.sources.files import StagingDirectory, Location
from millrace.sources.tables import batch_bytes

CHUNK_COL = "piece_no"
NUMERIC_VALUE_BYTES = 8


@dataclass(frozen=True)
class ChunkedBatchWriter:
    """Passes a batch to ``write`` in chunks of about ``batch_bytes``, ascending by ``column``.

    Rows with the same ``column`` value go to the same chunk. Chunk IDs increase across batches. As
    with micro-batches, only the last chunk before a restart can be replayed.
    """

    folder: Location
    column: str
    write: Callable[[DataFrame, int], None]

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        chunk_ids = self._piece_numbers(batch_df, batch_id)
        if len(chunk_ids) == 1:
            self.write(batch_df, chunk_ids[0])
            return
        batch_dir = self.folder / f"rows/{batch_id}"
        staging = None
        for i, chunk_id in enumerate(chunk_ids):
            marker = self.folder / f"done/{chunk_id}.json"
            chunk = batch_dir / f"{CHUNK_COL}={i}"
            if marker.exists():
                continue
            if not batch_dir.exists():
                staging = self._sort_into(batch_dir, batch_df, len(chunk_ids))
            chunk.make_folder()
            self.write(
                batch_df.sparkSession.read.schema(batch_df.schema).parquet(chunk.path),
                chunk_id,
            )
            marker.write_json({})
        if staging is not None:
            staging.discard()

    def _piece_numbers(self, batch_df: DataFrame, batch_id: int) -> range:
        """Return the batch's chunk IDs, persisted so that a replay matches on any cluster size."""
        ids_file, prev_file = (
            self.folder / f"numbers/{n}.json" for n in (batch_id, batch_id - 1)
        )
        if not ids_file.exists():
            start = prev_file.read_json()["stop"] if prev_file.exists() else batch_id
            [total_bytes] = batch_df.agg(
                zeroifnull(F.sum(_row_bytes(batch_df)))
            ).first()
            num_chunks = total_bytes // batch_bytes(batch_df.sparkSession) + 1
            ids_file.write_json({"start": start, "stop": start + num_chunks})
        id_range = ids_file.read_json()
        return range(id_range["start"], id_range["stop"])

    def _sort_into(
        self, target: Location, batch_df: DataFrame, count: int
    ) -> StagingDirectory:
        """Range-partition the batch into ``count`` chunk directories, each with a file per core."""
        files_per_chunk = cores(batch_df.sparkSession)
        staging = StagingDirectory(self.folder)
        ranged_df = batch_df.repartitionByRange(count * files_per_chunk, self.column)
        chunks_df = ranged_df.withColumn(
            CHUNK_COL, floor(spark_partition_id() / files_per_chunk)
        )
        chunks_df.write.partitionBy(CHUNK_COL).parquet(staging.folder.path)
        staging.commit(target)
        return staging


def _row_bytes(df: DataFrame) -> Column:
    var_length_cols = [
        F.col(name) for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = lit(NUMERIC_VALUE_BYTES * len(df.columns)).cast("long")
    return sum((zeroifnull(octet_length(col)) for col in var_length_cols), fixed_bytes)
