"""Input table schemas, with batch and streaming readers."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.session import cores
from millrace.sources.files import Location

POSITION_COLUMNS = ("partition_no", "msg_offset")
MESSAGE_SCHEMA = (
    "msg_offset bigint, partition_no bigint, msg_time timestamp_ntz, "
    "msg_key binary, msg_value binary"
)

# Spark's default file split size bounds, and the minimum input size that justifies a task.
MIN_SPLIT_BYTES = 4 * 1024 * 1024
MAX_SPLIT_BYTES = 128 * 1024 * 1024
MIN_TASK_BYTES = 128 * 1024

BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes a file stream reads per micro-batch."""
    return cores(spark) * BATCH_BYTES_PER_CORE


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, stored as a single file or a directory.

    Set ``spread_by`` for tables whose rows are expensive to parse. If the file layout would leave
    many cores idle, rows are first repartitioned by that column. Large tables never are.
    """

    name: str
    schema: str
    spread_by: str | None = None

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table at ``path`` as a batch DataFrame."""
        df = spark.read.schema(self.schema).parquet(path)
        return self._spread(df.select(*self.columns), Location(spark, path))

    def stream(
        self,
        spark: SparkSession,
        path: str,
        max_files: int | None = None,
        in_order: bool = False,
    ) -> DataFrame:
        """Read existing and newly arriving files at ``path`` as a stream.

        A backlog is split into micro-batches sized for the cluster, or of ``max_files`` files.
        Spark orders files by modification time, which does not reflect row order for files written
        in parallel. A job that sets ``in_order`` therefore receives all available files at once
        and splits the batch itself with ``Job.ordered``.
        """
        location = Location(spark, path)
        reader = spark.readStream.schema(self.schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        elif not in_order:
            reader = reader.option("maxBytesPerTrigger", batch_bytes(spark))
        if location.is_file():
            # The streaming file source only accepts directories and glob patterns.
            escaped_name = re.sub(r"([\\*?\[\]{},])", r"\\\1", location.name)
            path = f"{location.path.removesuffix(location.name)}{{{escaped_name}}}"
        elif not any(
            name.partition("=")[0] in self.columns for name in location.children()
        ):
            reader = reader.option("recursiveFileLookup", True)
        return self._spread(reader.parquet(path).select(*self.columns), location)

    def path_in(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def read_in(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` as a batch DataFrame."""
        return self.read(spark, self.path_in(data_dir))

    def stream_in(
        self, spark: SparkSession, data_dir: str, in_order: bool = False
    ) -> DataFrame:
        """Read the table from ``data_dir`` as a stream."""
        return self.stream(spark, self.path_in(data_dir), in_order=in_order)

    def _spread(self, df: DataFrame, location: Location) -> DataFrame:
        if self.spread_by is None or not location.exists():
            return df
        num_cores = cores(location.spark)
        file_sizes = list(islice(location.file_sizes(), num_cores))
        if location.is_file():
            num_splits = min(
                location.row_groups(), sum(file_sizes) // MIN_SPLIT_BYTES + 1
            )
        else:
            num_splits = sum(size // MAX_SPLIT_BYTES + 1 for size in file_sizes)
        num_partitions = min(num_cores, sum(file_sizes) // MIN_TASK_BYTES)
        if num_partitions <= max(2, 1.5 * num_splits):
            return df
        is_unbounded = df.isStreaming and not location.is_file()
        return df.repartition(
            num_cores if is_unbounded else num_partitions, self.spread_by
        )


# Text documents.
DOCUMENTS = Table("documents", "doc_id bigint, text string", spread_by="doc_id")

# Topic tables. Their payloads are, in order: text, JSON page views, JSON earthquake records, and
# order actions keyed by symbol. The last table combines several topics and has a topic column.
POSTS = Table("posts", MESSAGE_SCHEMA, spread_by="msg_offset")
PAGE_VIEWS = Table("page_views", MESSAGE_SCHEMA, spread_by="msg_offset")
QUAKE_MESSAGES = Table("quake_messages", MESSAGE_SCHEMA, spread_by="msg_offset")
STOCK_ORDERS = Table("stock_orders", MESSAGE_SCHEMA)
TOPIC_MESSAGES = Table(
    "topic_messages", f"topic string, {MESSAGE_SCHEMA}", spread_by="msg_offset"
)

# Word count lookup requests, one word per request.
COUNT_REQUESTS = Table(
    "count_requests", "request_id bigint, requested_at timestamp_ntz, word string"
)

# The schema registry: every version of each subject's JSON Schema.
SUBJECT_SCHEMAS = Table(
    "subject_schemas",
    "schema_id bigint, subject string, version_no int, json_schema string",
)

# Earthquake feed requests with their GeoJSON responses. host_time is local time in host_zone.
QUAKE_POLLS = Table(
    "quake_polls",
    "poll_id bigint, poller_id bigint, host_time timestamp_ntz, host_zone string, "
    "lookback_s int, http_status int, body string",
    spread_by="poll_id",
)

# Requests for the latest one-second bars of a watchlist, with their JSON responses.
BAR_POLLS = Table(
    "bar_polls",
    "poll_id bigint, poller_id bigint, polled_at timestamp_ntz, watchlist array<string>, "
    "http_status int, body string",
    spread_by="poll_id",
)

# Raw price history. For the same symbol and bar_time, a higher bar_id supersedes a lower one.
PRICE_BARS = Table(
    "price_bars",
    "bar_id bigint, symbol string, bar_time timestamp_ntz, open_price double, high_price double, "
    "low_price double, close_price double, volume double, loaded_at timestamp_ntz",
)

# One row per monitor callback from a stream worker. Event order is defined by seq, not ts.
TELEMETRY = Table(
    "telemetry",
    "seq bigint, ts timestamp_ntz, worker_id bigint, kind string, topic string, "
    "partition_no bigint, msg_offset bigint, item_name string, n bigint, status_code int, "
    "duration_ms double",
)
