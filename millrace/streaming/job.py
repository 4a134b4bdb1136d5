"""Output and state locations for streaming jobs, and the lifecycle of their queries."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from threading import Event, Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.times import format_interval
from millrace.operators.records import OK, filter_rejected
from millrace.session import cached, compute, cores, is_local, new_scratch_path
from millrace.sources.files import Location
from millrace.sources.topics import Declaration, FileTopic, Topic, TopicHost
from millrace.streaming.backlog import ChunkedBatchWriter
from millrace.streaming.outputs import BatchLog, BatchStateStore
from millrace.streaming.upserts import HistoryTable, KeyedTable, Transform

BatchWriter = Callable[[DataFrame, int], None]

IDENTITY_FILE = "_job.json"
PARAMETERS_FILE = "_parameters.json"

# Defaults, unless set on the session. State is kept in RocksDB with changelog checkpointing.
# Cached plans are coalesced; otherwise a small batch would write one file per shuffle partition.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# On local disk, Spark's default checkpoint file manager spawns several processes per file.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# Serializes config changes between jobs that share a session.
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class Step:
    """A single streaming query: a DataFrame and the writer for its micro-batches.

    ``write`` must be idempotent, as the last batch may be replayed after a restart. ``every``
    overrides the job's trigger interval in follow mode.
    """

    name: str
    rows: DataFrame
    write: BatchWriter
    mode: str = "append"
    every: timedelta | None = None

    def run_once(self, batch_id: int) -> None:
        """Write ``rows`` as a single batch. It must be a static DataFrame, not a stream."""
        self.write(self.rows, batch_id)


@dataclass(frozen=True)
class Job:
    """A streaming job's paths and trigger settings. Rerunning with the same paths resumes it.

    Outputs are written under ``target`` and checkpoints under ``state``. By default the job
    processes the available input and returns. With ``follow`` it first runs continuously, with
    ``every`` as the trigger interval, until ``stop`` is set or a query fails. Topics are
    directories under ``target`` unless a ``broker`` is given. ``topics`` overrides topic names and
    partition counts, keyed by default name.
    """

    spark: SparkSession
    target: str
    state: str
    follow: bool = False
    broker: TopicHost | None = None
    every: timedelta = timedelta(seconds=1)
    stop: Event = field(default_factory=Event)
    topics: Mapping[str, Declaration] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Job:
        """Create a job with no prior state in a new directory under the shared scratch path."""
        folder = new_scratch_path(spark, label)
        return cls(spark, f"{folder}/target", f"{folder}/state")

    def identity(self) -> str:
        """Return the job's unique ID, which is stable for the lifetime of its state."""
        id_file = Location(self.spark, f"{self.state}/{IDENTITY_FILE}")
        if not id_file.exists():
            id_file.write_json({"id": uuid.uuid4().hex})
        return id_file.read_json()["id"]

    def pin(self, **parameters: object) -> None:
        """Persist parameters that stored results depend on, and raise if they differ on resume."""
        params_file = Location(self.spark, f"{self.state}/{PARAMETERS_FILE}")
        if not params_file.claim(
            {name: str(value) for name, value in parameters.items()}
        ):
            raise ValueError(
                f"the job in {self.state} was started with {params_file.read_json()}"
            )

    def output(self, name: str) -> Location:
        """Return the path of an output under ``target``."""
        return Location(self.spark, f"{self.target}/{name}")

    def checkpoint(self, step_name: str) -> str:
        """Return the checkpoint location of a step."""
        return f"{self.state}/steps/{step_name}"

    def log(
        self, name: str, schema: str | StructType, form: str = "parquet"
    ) -> BatchLog:
        """Return an append-only output."""
        return BatchLog(self.output(name), schema, form)

    def table(
        self,
        name: str,
        schema: str | StructType,
        keys: Sequence[str],
        combine: Transform | None = None,
    ) -> KeyedTable:
        """Return an output table with one row per key."""
        return KeyedTable(self.output(name), schema, keys, combine)

    def topic(self, name: str, partitions: int) -> Topic:
        """Return an output topic, applying any name and partition override from ``topics``."""
        spec = self.topics.get(name, Declaration(name, partitions))
        if self.broker is not None:
            return self.broker.declare(self.spark, spec, client=self.identity())
        return FileTopic(self.output(spec.name), spec.partitions)

    def memory(self, name: str, schema: str | StructType) -> BatchStateStore:
        """Return a state store that carries a full snapshot from each batch to the next."""
        return BatchStateStore(
            Location(self.spark, f"{self.state}/memory/{name}"), schema
        )

    def history(self, name: str, schema: str | StructType, column: str) -> HistoryTable:
        """Return a state table that grows with the input, for range lookups on ``column``."""
        return HistoryTable(
            Location(self.spark, f"{self.state}/history/{name}"), schema, column
        )

    def quarantine(
        self, name: str, decoded_df: DataFrame, reject_cols: Sequence[str]
    ) -> Step:
        """Build a step that writes rejects to ``<name>_rejects``.

        The output contains ``reject_cols`` and the ``verdict`` column.
        """
        rejects_df = filter_rejected(decoded_df).select(*reject_cols, "verdict")
        rejects_log = self.log(f"{name}_rejects", rejects_df.schema)
        return Step(f"{name}_rejects", rejects_df, rejects_log.append)

    def screened(
        self,
        name: str,
        decoded_df: DataFrame,
        reject_cols: Sequence[str],
        write: BatchWriter,
        required_cols: Sequence[str],
    ) -> Step:
        """Build a step that decodes each batch once, quarantines rejects and writes valid rows.

        ``write`` receives only ``required_cols``; ``reject_cols`` are cached for rejects only.
        """
        reject = when(col("verdict") != OK, struct(*reject_cols, "verdict")).alias(
            "_reject"
        )
        df = decoded_df.select(*required_cols, reject)
        rejects_log = self.log(f"{name}_rejects", df.schema["_reject"].dataType)

        def split_and_write(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                rejects_log.append(
                    batch_df.dropna(subset="_reject").select("_reject.*"), batch_id
                )
                write(
                    batch_df.filter(col("_reject").isNull()).drop("_reject"), batch_id
                )

        return Step(name, df, split_and_write)

    def ordered(
        self, name: str, df: DataFrame, column: str, write: BatchWriter
    ) -> Step:
        """Build a step that writes large batches in bounded chunks, ascending by ``column``."""
        chunks_dir = Location(self.spark, f"{self.state}/pieces/{name}")
        return Step(name, df, ChunkedBatchWriter(chunks_dir, column, write))

    def run(self, *stages: Sequence[Step]) -> None:
        """Run stages in order, where each stage reads the output of earlier ones.

        Steps within a stage run concurrently. In follow mode all stages run at once; when stopped,
        they run once more in sequence to drain any data left between stages.
        """
        self._pair_target_with_state()
        if self.follow:
            self._follow([step for stage in stages for step in stage])
        for stage in stages:
            with self._started(stage, follow=False) as queries:
                for query in queries:
                    query.awaitTermination()

    def _follow(self, steps: Sequence[Step]) -> None:
        with self._started(steps, follow=True) as queries:
            while all(query.isActive for query in queries) and not self.stop.wait(0.5):
                pass
            for query in queries:
                _stop_gracefully(query)
                if query.exception() is not None:
                    raise query.exception()

    @contextmanager
    def _started(
        self, steps: Sequence[Step], follow: bool
    ) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            with _QUERY_START_LOCK, _with_default_settings(
                self.spark, self._default_settings()
            ):
                for step in steps:
                    queries.append(self._start(step, follow))
            yield queries
        finally:
            for query in queries:
                query.stop()

    def _start(self, step: Step, follow: bool) -> StreamingQuery:
        interval_trigger = {"processingTime": format_interval(step.every or self.every)}
        has_state = Location(self.spark, f"{self.checkpoint(step.name)}/state").exists()
        return (
            step.rows.writeStream.outputMode(step.mode)
            .queryName(f"{step.name}_{self.identity()[:8]}")
            .option("checkpointLocation", self.checkpoint(step.name))
            .trigger(**(interval_trigger if follow else {"availableNow": True}))
            .foreachBatch(
                _force_first_batch_evaluation(step.write) if has_state else step.write
            )
            .start()
        )

    def _default_settings(self) -> dict[str, str]:
        settings = dict(STREAM_SETTINGS)
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = str(cores(self.spark))
            if Location(self.spark, self.state).uri.startswith("file:"):
                settings |= LOCAL_DISK_SETTINGS
        return settings

    def _pair_target_with_state(self) -> None:
        """Raise if the target was written with different state, as batch IDs would collide."""
        if not self.output(IDENTITY_FILE).claim({"id": self.identity()}):
            raise ValueError(
                f"{self.target} was not written with the state in {self.state}"
            )


def _stop_gracefully(query: StreamingQuery) -> None:
    """Stop a query after its current micro-batch completes, instead of interrupting it."""

    def get_last_batch_id() -> int | None:
        return getattr(query.lastProgress, "batchId", None)

    completed_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == completed_id
    ):
        time.sleep(0.01)
    query.stop()


def _force_first_batch_evaluation(write: BatchWriter) -> BatchWriter:
    """Wrap a writer so that a resumed stateful query always evaluates its first batch.

    That batch may be a replay. Sinks skip batches that are already committed, but Spark only saves
    state when the batch is evaluated.
    """
    is_first = True

    def compute_and_write(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first
        if not is_first:
            return write(batch_df, batch_id)
        is_first = False
        with cached(batch_df):
            compute(batch_df)
            return write(batch_df, batch_id)

    return compute_and_write


@contextmanager
def _with_default_settings(
    spark: SparkSession, wanted: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults for unset config keys while queries start; each query keeps its own copy."""
    missing = {
        key: value for key, value in wanted.items() if spark.conf.get(key, None) is None
    }
    for key, value in missing.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing:
            spark.conf.unset(key)
