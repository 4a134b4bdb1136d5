"""Sharded binary storage for token sequences, with random access for training data loaders.

A dataset is a directory of shards plus a manifest. Each shard has a ``.records`` file with one
framed sequence per document and an ``.index`` file with each record's location. Token ids use two
bytes if the vocabulary fits, otherwise four. The manifest is a Parquet table with one row per shard.

Each task attempt writes uniquely named files, and Spark commits the manifest last. Orphaned files
from failed or speculative attempts are therefore never listed in the manifest or read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from millrace.llm import batches, framing
from millrace.llm.columns import sanitize_utf8
from millrace.llm.subwords import BroadcastTokenizer, pack_token_ids
from millrace.operators.ordered import RangeBuckets, running_sum
from millrace.session import get_shuffle_partitions
from millrace.sources.files import Location

MANIFEST_SCHEMA = (
    "shard_no int, shard string, id_bytes int, n_records bigint, n_tokens bigint"
)
INDEX_SCHEMA = "doc_id bigint, start bigint, shard string, id_bytes int, offset bigint, size bigint"
SEQUENCES_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
BUFFER_BYTES = 1024 * 1024


@dataclass(frozen=True)
class TokenRecordDataset:
    """A dataset on storage shared by all executors. Spark uses ``path`` and Arrow uses ``uri``."""

    path: str
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> TokenRecordDataset:
        """Return the dataset located at ``path``."""
        return cls(path, Location(spark, path).uri)

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: BroadcastTokenizer,
        eos_id: int,
        shards: int | None = None,
    ) -> TokenRecordDataset:
        """Tokenize each full text, append ``eos_id``, and write a new dataset sorted by ``doc_id``.

        Every row becomes a record; a null or empty text produces only the EOS token. Null ids sort
        first, and ties are broken by text hash. Writes at most ``shards`` shards, by default one
        per shuffle partition. Raises ``FileExistsError`` if the directory is not empty.
        """
        output_dir = Location(docs.sparkSession, path)
        if output_dir.children():
            raise FileExistsError(f"{path} is not empty")
        output_dir.make_folder()
        dataset = cls(path, output_dir.uri)
        id_dtype = np.dtype(
            "<u2" if max(tokenizer.vocabulary_size - 1, eos_id) < 2**16 else "<u4"
        )

        def tokenize(
            partition: Iterable[pa.RecordBatch],
        ) -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in partition:
                for chunk in batches.parts(batch["text"]):
                    ids, offsets = tokenizer.encode(batch["text"][chunk])
                    ids = np.insert(ids, offsets[1:], eos_id).astype(id_dtype)
                    spans = pairwise((offsets + np.arange(len(offsets))).tolist())
                    yield from zip(
                        batch["doc_id"][chunk].to_pylist(),
                        (ids[start:end] for start, end in spans),
                    )

        def write_shard(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(partition, None)) is not None:
                yield dataset._write_shard(
                    tokenize(chain([first_batch], partition)), id_dtype.itemsize
                )

        sort_keys = ("doc_id", xxhash64("text"))
        (
            docs.select(col("doc_id").cast("long"), sanitize_utf8())
            .repartitionByRange(
                shards or get_shuffle_partitions(docs.sparkSession), *sort_keys
            )
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_shard, MANIFEST_SCHEMA)
            .write.parquet(f"{path}/manifest")
        )
        return dataset

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return one row per shard, with the global token offset of its first record in ``start``."""
        manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.path}/manifest"
        )
        token_offset = running_sum(col("n_tokens")).before()
        return (
            RangeBuckets.fit(manifest_df, [], ["shard_no"])
            .running(manifest_df, start=token_offset)
            .fillna(0, "start")
        )

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each record's global token offset (``start``) and byte range within its shard."""

        def read_indexes(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                self._entries(shard) for batch in shards for shard in batch.to_pylist()
            )

        return self._dealt_shards(spark).mapInArrow(read_indexes, INDEX_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records, with ``token_ids`` packed as little-endian 32-bit integers.

        Shards are scanned sequentially. A corrupt or missing record fails the job.
        """

        def scan_shards(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_dir = pyarrow.fs.FileSystem.from_uri(self.uri)
            for shard in chain.from_iterable(batch.to_pylist() for batch in shards):
                path = f"{base_dir}/{shard['shard']}.records"
                with filesystem.open_input_stream(path, None, BUFFER_BYTES) as stream:
                    for entries in _chunk_index_entries(self._entries(shard)):
                        yield _decode_sequences(
                            entries, framing.read_payloads(stream, len(entries))
                        )

        return self._dealt_shards(spark).mapInArrow(scan_shards, SEQUENCES_SCHEMA)

    def fetch(self, index_df: DataFrame) -> DataFrame:
        """Read only the records referenced by the given index rows, preserving their order."""

        def read_payloads(entries: pa.RecordBatch) -> Iterator[bytes]:
            filesystem, base_dir = pyarrow.fs.FileSystem.from_uri(self.uri)
            for shard, locations in groupby(
                entries.to_pylist(), lambda entry: entry["shard"]
            ):
                with filesystem.open_input_file(f"{base_dir}/{shard}.records") as file:
                    for location in locations:
                        record = file.read_at(location["size"], location["offset"])
                        yield from framing.read_payloads(io.BytesIO(record), 1)

        def fetch_records(
            partition: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _decode_sequences(chunk, read_payloads(chunk))
                for batch in partition
                for chunk in _chunk_index_entries(batch)
            )

        return index_df.mapInArrow(fetch_records, SEQUENCES_SCHEMA)

    def shuffled(self, spark: SparkSession, seed: int) -> DataFrame:
        """Read all records in a pseudorandom order determined by ``seed``. Only the index is shuffled."""
        sort_key = xxhash64(lit(seed), "start")
        return self.fetch(
            self.index(spark)
            .repartitionByRange(sort_key)
            .sortWithinPartitions(sort_key)
        )

    def _dealt_shards(self, spark: SparkSession) -> DataFrame:
        return self.manifest(spark).repartition(get_shuffle_partitions(spark))

    def _write_shard(
        self, sequences: Iterable[tuple[int | None, np.ndarray]], id_bytes: int
    ) -> pa.RecordBatch:
        """Write this task's records and index files, and return the shard's manifest row."""
        filesystem, base_dir = pyarrow.fs.FileSystem.from_uri(self.uri)
        partition_id = TaskContext.get().partitionId()
        shard = f"shard-{partition_id:06d}-{uuid.uuid4().hex}"
        offset = n_records = n_tokens = 0
        with (
            filesystem.open_output_stream(
                f"{base_dir}/{shard}.records", None, BUFFER_BYTES
            ) as records_file,
            filesystem.open_output_stream(
                f"{base_dir}/{shard}.index", None, BUFFER_BYTES
            ) as index_file,
        ):
            for doc_id, ids in sequences:
                size = records_file.write(framing.encode_record(ids.tobytes()))
                entry = (offset, size, doc_id or 0, doc_id is not None)
                index_file.write(np.array(entry, framing.INDEX_ENTRY_DTYPE).tobytes())
                offset, n_records, n_tokens = (
                    offset + size,
                    n_records + 1,
                    n_tokens + len(ids),
                )
        return pa.record_batch(
            {
                "shard_no": pa.array([partition_id], pa.int32()),
                "shard": [shard],
                "id_bytes": pa.array([id_bytes], pa.int32()),
                "n_records": [n_records],
                "n_tokens": [n_tokens],
            }
        )

    def _entries(self, shard: dict) -> pa.RecordBatch:
        filesystem, base_dir = pyarrow.fs.FileSystem.from_uri(self.uri)
        with filesystem.open_input_stream(
            f"{base_dir}/{shard['shard']}.index", None
        ) as stream:
            entries = np.frombuffer(stream.read(), framing.INDEX_ENTRY_DTYPE)
        token_offsets = batches.lengths_to_offsets(
            (entries["size"] - framing.FRAME_OVERHEAD_BYTES) // shard["id_bytes"]
        )
        if (len(entries), token_offsets[-1]) != (shard["n_records"], shard["n_tokens"]):
            raise ValueError(f"the index of {shard['shard']} is damaged or cut short")
        return pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": shard["start"] + token_offsets[:-1],
                "shard": pa.repeat(shard["shard"], len(entries)),
                "id_bytes": np.full(len(entries), shard["id_bytes"], np.int32),
                "offset": entries["offset"].copy(),
                "size": entries["size"].copy(),
            }
        )


def _chunk_index_entries(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into consecutive chunks whose records fit in memory."""
    return (
        entries[chunk] for chunk in batches.chunk_by_size(entries["size"].to_numpy())
    )


def _decode_sequences(
    entries: pa.RecordBatch, payloads: Iterable[bytes]
) -> pa.RecordBatch:
    widths = entries["id_bytes"].to_pylist()
    ids = [
        np.frombuffer(payload, f"<u{width}") for payload, width in zip(payloads, widths)
    ]
    lengths = np.array([len(sequence) for sequence in ids])
    return pa.record_batch(
        {
            "doc_id": entries["doc_id"],
            "start": entries["start"],
            "n_tokens": lengths,
            "token_ids": pack_token_ids(
                np.concatenate(ids), batches.lengths_to_offsets(lengths)
            ).cast(pa.binary()),
        }
    )
