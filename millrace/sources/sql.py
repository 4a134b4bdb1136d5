"""SQL database access over JDBC or through a shared SQLite file.

Executors read and write the data; the driver only runs DDL, metadata and count queries.
"""

from __future__ import annotations

import sqlite3
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from millrace.session import (
    compute,
    new_scratch_path,
    get_settings_by_prefix,
    drop_size_estimate,
)
from millrace.sources.files import Location

SETTING_PREFIX = "spark.millrace.database."
EMBEDDED_DRIVER_CLASS = "org.apache.derby.jdbc.EmbeddedDriver"

MIN_ROWS_PER_READ = 20_000
BUCKETS_PER_READ = 8
RANGES_PER_QUERY = 64

# TINYINT, SMALLINT, INTEGER and BIGINT in java.sql.Types.
INTEGER_TYPE_CODES = (-6, 5, 4, -5)

SQLITE_LOCK_TIMEOUT_SECONDS = 600
SQLITE_CACHE_KB = 64_000
SQLITE_FETCH_SIZE = 10_000
SQLITE_COLUMN_TYPES = {
    "SMALLINT": pa.int16(),
    "INTEGER": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE PRECISION": pa.float64(),
    "VARCHAR": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


class SqlColumn(NamedTuple):
    """Column metadata reported by the database."""

    position: int
    name: str
    type_name: str
    nullable: bool
    is_integer: bool


class KeyRange(NamedTuple):
    """The minimum key, maximum key and row count of a range of rows."""

    low: float
    high: float
    rows: int


@dataclass(frozen=True)
class Database:
    """A JDBC URL with connection properties (such as user and password) and load limits."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_read: int = 250_000

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an embedded database.

        Local sessions use Derby. Only one process can open a Derby database, so clusters use
        SQLite in the shared directory.
        """
        db_dir = Location(spark, new_scratch_path(spark, "database"))
        if spark.sparkContext.master.partition("[")[0] != "local":
            return SqliteDatabase.inside(db_dir)
        # Derby needs a plain local path; it treats a path starting with // as a server address.
        if db_dir.uri.startswith("file:"):
            db_dir.make_folder()
            path = unquote(urlsplit(db_dir.uri).path)
        else:
            path = tempfile.mkdtemp(prefix="millrace-database-")
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{path}/derby.log"
        )
        return cls(
            spark,
            f"jdbc:derby:{path}/data;create=true",
            {"driver": EMBEDDED_DRIVER_CLASS},
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the database configured by ``spark.millrace.database.*``, or None if unset."""
        properties = get_settings_by_prefix(spark, SETTING_PREFIX)
        return (
            cls(spark, properties.pop("url"), properties)
            if "url" in properties
            else None
        )

    def query(self, statement: str, *values: object) -> list[tuple]:
        """Execute a statement on the driver and return any rows. Intended for small results."""
        with self._connection() as connection:
            with closing(connection.prepareStatement(statement)) as prepared:
                for position, value in enumerate(values, 1):
                    prepared.setObject(position, value)
                if not prepared.execute():
                    return []
                result, rows = prepared.getResultSet(), []
                num_columns = result.getMetaData().getColumnCount()
                while result.next():
                    rows.append(
                        tuple(
                            result.getObject(index + 1) for index in range(num_columns)
                        )
                    )
                return rows

    def columns(self, table: str) -> list[SqlColumn]:
        """Fetch a table's column metadata."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            meta = statement.executeQuery(
                f"SELECT * FROM {table} WHERE 1 = 0"
            ).getMetaData()
            return [
                SqlColumn(
                    position,
                    meta.getColumnLabel(position),
                    meta.getColumnTypeName(position),
                    meta.isNullable(position) != 0,
                    meta.getColumnType(position) in INTEGER_TYPE_CODES,
                )
                for position in range(1, meta.getColumnCount() + 1)
            ]

    def ensure_table(self, table: str, columns_ddl: str) -> None:
        """Create a table if it does not exist."""
        try:
            self.query(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            self.query(f"CREATE TABLE {table} ({columns_ddl})")

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows in batches, using at most ``connections`` tasks."""
        writer = df.write.options(numPartitions=self.connections, batchsize=10_000)
        writer.jdbc(self.url, table, "append", dict(self.properties))

    def read(
        self, table: str, split_by: str | None = None, where: str = "1 = 1"
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the numeric column ``split_by``.

        ``split_by`` defaults to the first integer column; if there is none, the table is read over
        a single connection. At most ``connections`` ranges are read concurrently. All three
        arguments are raw SQL fragments.
        """
        if split_by is None:
            split_by = self._first_integer(table)
        ranges = [] if split_by is None else self._ranges(table, split_by, where)
        predicates = [f"({where}) AND ({condition})" for condition in ranges] or [where]
        return self._select(table, predicates).coalesce(self.connections)

    def _first_integer(self, table: str) -> str | None:
        integer_columns = [
            column.name for column in self.columns(table) if column.is_integer
        ]
        return self._quoted(integer_columns[0]) if integer_columns else None

    def _select(self, table: str, predicates: list[str]) -> DataFrame:
        """Read a table with one partition per predicate."""
        properties = {"fetchsize": "10000", **self.properties}
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def _ranges(self, table: str, key: str, where: str) -> list[str]:
        """Build range predicates that split a table into partitions of up to ``rows_per_read``.

        A range can exceed the limit if all its rows share one key. Equal strides would put nearly
        all rows in one partition when keys are skewed. Instead, histogram queries subdivide
        oversized ranges until none remain, and adjacent buckets are then merged up to the limit.
        The first and last ranges are unbounded, so the predicates cover every row even if the
        table changes concurrently.
        """
        source = f"{table} WHERE ({where})"
        [key_stats] = self.query(
            f"SELECT MIN({key}), MAX({key}), COUNT({key}) FROM {source}"
        )
        buckets = [KeyRange(*key_stats)]
        rows_per_connection = max(
            MIN_ROWS_PER_READ, buckets[0].rows // self.connections
        )
        max_rows = min(self.rows_per_read, rows_per_connection)
        while oversized := [b for b in buckets if b.rows > max_rows and b.low < b.high]:
            oversized = oversized[:RANGES_PER_QUERY]
            histogram = self.query(
                _build_histogram_query(source, key, oversized, max_rows)
            )
            buckets = sorted(
                {*buckets} - {*oversized} | {KeyRange(*row) for row in histogram}
            )
        bounds, partition_rows = [], buckets[0].rows
        for previous, bucket in pairwise(buckets):
            if partition_rows + bucket.rows > max_rows:
                bounds.append(previous.high)
                partition_rows = 0
            partition_rows += bucket.rows
        if not bounds:
            return []
        inner_ranges = [
            f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} <= {bounds[0]} OR {key} IS NULL",
            *inner_ranges,
            f"{key} > {bounds[-1]}",
        ]

    def _quoted(self, name: str) -> str:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return quote + name.replace(quote, quote * 2) + quote

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            connection = getattr(jvm, self.properties["driver"])().connect(
                self.url, properties
            )
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        with closing(connection):
            yield connection


class SqliteDatabase(Database):
    """An SQLite database at a ``file:`` URI. Each task opens its own connection.

    All nodes must mount the file at the same path, on a file system with cross-node locking. Reads
    run concurrently, while writes are serialized.
    """

    @classmethod
    def inside(cls, db_dir: Location) -> SqliteDatabase:
        """Return the database in a mounted directory, which is created if it does not exist."""
        if not db_dir.uri.startswith("file:"):
            raise RuntimeError(
                f"set {SETTING_PREFIX}url to a database that executors can reach, "
                "or spark.checkpoint.dir to a folder that they all mount"
            )
        db_dir.make_folder()
        return cls(db_dir.spark, (db_dir / "data.sqlite").uri)

    def query(self, statement: str, *values: object) -> list[tuple]:
        with _connect_sqlite(self.url) as connection, connection:
            return connection.execute(statement, values).fetchall()

    def columns(self, table: str) -> list[SqlColumn]:
        table_info = self.query(f"PRAGMA table_info({table})")
        if not table_info:
            raise LookupError(f"there is no table {table}")
        return [
            SqlColumn(
                index + 1,
                name,
                sql_type.partition("(")[0],
                not required,
                "INT" in sql_type,
            )
            for index, name, sql_type, required, *_ in table_info
        ]

    def ensure_table(self, table: str, columns_ddl: str) -> None:
        self.query(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl})")

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows using at most ``connections`` tasks, with one transaction per task.

        Each task stages its rows in a temporary database and locks the shared one only to copy
        them. It records its task ID in the same transaction, which makes task retries idempotent.
        """
        if not self.query(f"PRAGMA table_info({table})"):
            self._create_table(table, to_arrow_schema(df.schema))
        self.ensure_table("append_receipts", "task VARCHAR NOT NULL PRIMARY KEY")
        url, append_id = self.url, uuid.uuid4().hex
        cols = ", ".join(map(self._quoted, df.columns))
        params = ",".join("?" * len(df.columns))

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            task_id = f"{append_id}-{TaskContext.get().partitionId()}"
            with _connect_sqlite("") as db:
                db.execute(f"CREATE TABLE gathered ({cols})")
                for batch in batches:
                    values = zip(*map(_to_sqlite_values, batch.columns))
                    db.executemany(f"INSERT INTO gathered VALUES ({params})", values)
                db.commit()
                db.execute("ATTACH ? AS shared", [url])
                db.execute(f"PRAGMA shared.cache_size = -{SQLITE_CACHE_KB}")
                db.execute("BEGIN IMMEDIATE")
                if db.execute(
                    "INSERT OR IGNORE INTO append_receipts VALUES (?)", [task_id]
                ).rowcount:
                    db.execute(
                        f"INSERT INTO shared.{table} ({cols}) SELECT * FROM main.gathered"
                    )
                db.commit()
            yield from ()

        compute(df.coalesce(self.connections).mapInArrow(write_partition, df.schema))

    def _create_table(self, table: str, schema: pa.Schema) -> None:
        """Create a table with an index on the default partition column for reads."""
        type_names = {
            arrow_type: name for name, arrow_type in SQLITE_COLUMN_TYPES.items()
        }
        if unsupported := [
            column.name for column in schema if column.type not in type_names
        ]:
            raise TypeError(f"a file database has no type for {', '.join(unsupported)}")
        col_defs = [
            f"{self._quoted(column.name)} {type_names[column.type]}"
            for column in schema
        ]
        self.ensure_table(table, ", ".join(col_defs))
        if key := self._first_integer(table):
            self.query(
                f"CREATE INDEX {self._quoted(f'{table}_ranges')} ON {table} ({key})"
            )

    def _select(self, table: str, predicates: list[str]) -> DataFrame:
        url, columns = self.url, self.columns(table)
        schema = pa.schema(
            {column.name: SQLITE_COLUMN_TYPES[column.type_name] for column in columns}
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _connect_sqlite(url) as connection:
                for index in (
                    index for batch in batches for index in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(
                        f"SELECT * FROM {table} WHERE {predicates[index]}"
                    )
                    while rows := cursor.fetchmany(SQLITE_FETCH_SIZE):
                        arrays = list(
                            map(_from_sqlite_values, zip(*rows), schema.types)
                        )
                        yield pa.record_batch(arrays, schema=schema)

        index_df = self.spark.range(0, len(predicates), 1, len(predicates)).toDF("id")
        # Spark would otherwise estimate the table's size from index_df and broadcast it in joins.
        return drop_size_estimate(index_df).mapInArrow(
            read_partition, from_arrow_schema(schema)
        )

    def _quoted(self, name: str) -> str:
        return '"' + name.replace('"', '""') + '"'


def _connect_sqlite(url: str) -> closing[sqlite3.Connection]:
    """Connect to SQLite. An empty URL opens a temporary database that is deleted on close."""
    return closing(sqlite3.connect(url, timeout=SQLITE_LOCK_TIMEOUT_SECONDS, uri=True))


def _to_sqlite_values(column: pa.Array) -> list:
    """Convert an Arrow array to SQLite values, encoding timestamps as UTC strings."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us", "UTC")).cast(pa.string())
    if pa.types.is_floating(column.type):
        # Encode NaN as a string because SQLite would store it as NULL.
        return ["NaN" if value != value else value for value in column.to_pylist()]
    return column.to_pylist()


def _from_sqlite_values(values: Sequence, kind: pa.DataType) -> pa.Array:
    if pa.types.is_timestamp(kind):
        return pa.array(values, pa.string()).cast(kind)
    if pa.types.is_floating(kind):
        values = [float(value) if value == "NaN" else value for value in values]
    return pa.array(values, kind)


def _build_histogram_query(
    source: str, key: str, ranges: Sequence[KeyRange], max_rows: int
) -> str:
    """Build a query that returns the non-empty, equal-width buckets within each key range.

    Keys are offset from the midpoint of their range so that the subtraction cannot overflow.
    """
    range_cases, bucket_cases = [], []
    for range_index, (low, high, count) in enumerate(ranges):
        midpoint = (low + high + 1) // 2 if isinstance(low, int) else low / 2 + high / 2
        bucket_width = float(high - low) / (BUCKETS_PER_READ * count / max_rows)
        when_clause = f"WHEN {key} >= {low} AND {key} <= {high} THEN"
        range_cases.append(f"{when_clause} {range_index}")
        bucket_cases.append(
            f"{when_clause} FLOOR(({key} - ({midpoint})) / {bucket_width:E})"
        )
    return (
        f"SELECT MIN(k), MAX(k), COUNT(*) FROM (SELECT {key} AS k, "
        f"CASE {' '.join(range_cases)} ELSE -1 END AS r, CASE {' '.join(bucket_cases)} ELSE 0 END AS b "
        f"FROM {source}) bucketed WHERE r >= 0 GROUP BY r, b"
    )


def export_table(
    database: Database, table: str, target: str, split_by: str | None = None
) -> DataFrame:
    """Export a table to ``target/rows`` and its schema to ``target/columns``; return the copy."""
    spark = database.spark
    df = database.read(table, split_by)
    df.write.parquet(f"{target}/rows")
    column_metadata = [
        struct(
            lit(column.position).alias("position"),
            lit(column.name).alias("name"),
            lit(column.type_name).alias("type"),
            lit(column.nullable).alias("nullable"),
        )
        for column in database.columns(table)
    ]
    spark.tvf.inline(array(*column_metadata)).write.json(f"{target}/columns")
    return spark.read.parquet(f"{target}/rows")
