"""Publishing to partitioned topics, with a Parquet-backed implementation that needs no broker."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, get, lit, pmod, when, xxhash64

from millrace.functions.literals import collection_literal
from millrace.operators.ordered import RangeBuckets, running_count
from millrace.session import cached
from millrace.sources.files import Location
from millrace.sources.tables import MESSAGE_SCHEMA
from millrace.streaming.outputs import BatchLog

CONTENT_COLUMNS = ("msg_time", "msg_key", "msg_value", "headers")


@dataclass(frozen=True)
class Declaration:
    """A topic name and the partition count to use if the topic has to be created."""

    name: str
    partitions: int

    def __post_init__(self) -> None:
        if (
            not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", self.name)
            or self.partitions < 1
        ):
            raise ValueError(f"{self} needs a plain name and at least one partition")


class Topic(Protocol):
    """A partitioned message log, backed by files or a broker."""

    name: str
    partitions: int

    def append(
        self,
        messages: DataFrame,
        order_by: Sequence[str],
        sequence: int,
        producer: str = "main",
    ) -> None:
        """Append messages sorted by ``order_by``, under the producer's ``sequence`` number."""

    def read(self) -> DataFrame:
        """Read all messages in the topic."""

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream the messages; ``in_order`` preserves per-partition offset order across batches."""


class TopicHost(Protocol):
    """Provides topics that can be shared between jobs."""

    def declare(
        self, spark: SparkSession, spec: Declaration, client: str = ""
    ) -> Topic:
        """Get or create a topic. An existing topic is left unchanged.

        ``client`` namespaces producer sequence numbers so that different jobs do not collide.
        """


def to_messages(
    df: DataFrame,
    *,
    time: Column,
    key: Column | None,
    value: Column,
    headers: Sequence[str] = (),
) -> DataFrame:
    """Add the topic message columns. ``headers`` lists the columns to send as string headers."""
    entries = [
        col for name in headers for col in (lit(name), F.col(name).cast("string"))
    ]
    return df.withColumns(
        {
            "msg_time": time,
            "msg_key": lit(key).cast("binary"),
            "msg_value": value.cast("binary"),
            "headers": create_map(*entries).cast("map<string,string>"),
        }
    )


def get_header(name: str, data_type: str) -> Column:
    """Extract a message header as a column of the same name, cast to ``data_type``."""
    return F.col("headers")[name].cast(data_type).alias(name)


def republish(
    messages: DataFrame, topic: Topic, sequence: int, producer: str = "main"
) -> None:
    """Append messages from another topic, preserving the order within each source partition.

    The ``source_partition`` and ``source_offset`` headers record each message's origin.
    """
    source_cols = ["source_offset", "source_partition"]
    outgoing_df = to_messages(
        messages.withColumnsRenamed(
            dict(zip(["msg_offset", "partition_no"], source_cols))
        ),
        time=F.col("msg_time"),
        key=F.col("msg_key"),
        value=F.col("msg_value"),
        headers=source_cols,
    )
    topic.append(outgoing_df, source_cols, sequence, producer)


class FileTopic:
    """A file-backed topic, hash-partitioned by key, with contiguous offsets starting at 0.

    Writes use optimistic concurrency: a producer that loses the race to commit the next batch
    fails and can safely retry.
    """

    def __init__(self, folder: Location, partitions: int, client: str = "") -> None:
        if partitions < 1:
            raise ValueError("a topic needs at least one partition")
        self.name = folder.name
        self.partitions = partitions
        self._client = client
        self._log = BatchLog(folder, f"{MESSAGE_SCHEMA}, headers map<string,string>")
        self._next = 0

    def append(
        self,
        messages: DataFrame,
        order_by: Sequence[str],
        sequence: int,
        producer: str = "main",
    ) -> None:
        """Append messages sorted by the ``order_by`` columns, which must form a unique key.

        Appends are idempotent: each producer uses an increasing ``sequence``, and one that is
        already committed is a no-op. Messages with a null key are spread evenly across partitions.
        """
        metadata = self._last_note()
        producer = self._client + producer
        if len(metadata["ends"]) != self.partitions:
            raise ValueError(
                f"{self._log.folder.path} has {len(metadata['ends'])} partitions"
            )
        if (
            producer in metadata["producers"]
            and sequence <= metadata["producers"][producer]
        ):
            return
        null_key_hash = when(F.col("msg_key").isNull(), xxhash64(*order_by))
        partition = pmod(
            null_key_hash.otherwise(xxhash64("msg_key")), lit(self.partitions)
        )
        routed_df = messages.select(
            *dict.fromkeys([*order_by, *CONTENT_COLUMNS]), partition.alias("_route")
        )
        with cached(routed_df):
            counts = dict(routed_df.groupBy("_route").count().collect())
            buckets = RangeBuckets.fit(
                routed_df, ["_route"], order_by, sum(counts.values())
            )
            base_offset = get(
                collection_literal(metadata["ends"], "array<bigint>"),
                F.col("_route").cast("int"),
            )
            with_offsets_df = buckets.running(
                routed_df, _place=running_count()
            ).withColumns(
                {
                    "partition_no": F.col("_route"),
                    "msg_offset": base_offset + F.col("_place") - 1,
                }
            )
            new_metadata = {
                "next": metadata["next"] + 1,
                "ends": [
                    end + counts.get(i, 0) for i, end in enumerate(metadata["ends"])
                ],
                "producers": {**metadata["producers"], producer: sequence},
            }
            self._log.append(with_offsets_df, metadata["next"], new_metadata)
            self._next = new_metadata["next"]

    def read(self) -> DataFrame:
        """Read all messages in the topic."""
        return self._log.read()

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream the messages; with ``in_order``, an append is never split across micro-batches."""
        return self._log.stream(in_order)

    def _last_note(self) -> dict:
        """Return the latest end offsets and producer sequence numbers.

        Avoids a directory listing if this instance wrote the latest batch.
        """
        is_current = self._next > 0 and not self._log.batch(self._next).exists()
        metadata = self._log.last_note(before=self._next if is_current else None)
        return metadata or {"next": 0, "ends": [0] * self.partitions, "producers": {}}


@dataclass(frozen=True)
class FileTopicProvider:
    """A directory of file-backed topics that jobs can share in place of a broker."""

    path: str

    def declare(
        self, spark: SparkSession, spec: Declaration, client: str = ""
    ) -> FileTopic:
        """Get or create a topic. An existing topic keeps its partition count and messages."""
        folder = Location(spark, self.path) / spec.name
        config_file = folder / "_topic.json"
        config_file.claim({"partitions": spec.partitions})
        return FileTopic(folder, config_file.read_json()["partitions"], client)
