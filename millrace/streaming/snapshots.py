"""Full snapshots of a keyed result, appended to an SQL table exactly once each."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from millrace.sources.clock import utc_now
from millrace.sources.sql import Database

LOGGER = logging.getLogger(__name__)

WRITE_ATTEMPTS = 3


class SnapshotTable:
    """An SQL table of snapshots, with a ``<name>_ledger`` table that tracks which are complete.

    Tasks commit independently, so an interrupted write can leave a partial snapshot. A retry
    reuses the snapshot number and timestamp and inserts the missing rows; the primary key prevents
    duplicates. ``columns`` maps column names to SQL types. The first key must be numeric because
    it is used to partition reads.
    """

    def __init__(
        self,
        database: Database,
        name: str,
        columns: Mapping[str, str],
        keys: Sequence[str],
    ) -> None:
        self.database = database
        self.name = name
        self.ledger = f"{name}_ledger"
        self.columns = list(columns)
        self.keys = list(keys)
        column_ddl = ", ".join(
            f"{column} {sql_type} NOT NULL" for column, sql_type in columns.items()
        )
        database.ensure_table(
            name,
            f"snapshot_no BIGINT NOT NULL, query_time TIMESTAMP NOT NULL, {column_ddl}, "
            f"PRIMARY KEY (snapshot_no, {', '.join(keys)})",
        )
        database.ensure_table(
            self.ledger,
            "snapshot_no BIGINT NOT NULL PRIMARY KEY, label VARCHAR(100) NOT NULL UNIQUE, "
            "query_time VARCHAR(32) NOT NULL, is_complete SMALLINT NOT NULL",
        )

    def append(self, df: DataFrame, label: str) -> None:
        """Write the rows as a new snapshot, or resume the incomplete snapshot with this label."""
        ledger_rows = self.database.query(
            f"SELECT snapshot_no, query_time, is_complete FROM {self.ledger} WHERE label = ?",
            label,
        )
        snapshot_no, query_time, is_complete = (
            ledger_rows[0] if ledger_rows else self._begin(label, utc_now())
        )
        if is_complete:
            return
        metadata_cols = {
            "snapshot_no": lit(snapshot_no),
            "query_time": lit(f"{query_time}Z").cast("timestamp"),
        }
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            is_retry = bool(ledger_rows) or attempt > 1
            missing_df = (
                df.join(self.read(snapshot_no), self.keys, "left_anti")
                if is_retry
                else df
            )
            try:
                sorted_df = missing_df.sortWithinPartitions(*self.keys)
                self.database.append(
                    sorted_df.select(*self.columns).withColumns(metadata_cols),
                    self.name,
                )
                break
            except Py4JJavaError:
                # A task lost right after committing hits a primary key violation when it is rerun.
                if attempt == WRITE_ATTEMPTS:
                    raise
                LOGGER.warning(
                    "snapshot %d of %s failed; completing it", snapshot_no, self.name
                )
        self.database.query(
            f"UPDATE {self.ledger} SET is_complete = 1 WHERE snapshot_no = ?",
            snapshot_no,
        )

    def read(self, snapshot_no: int) -> DataFrame:
        """Return the rows of one snapshot. Snapshots are numbered from 1."""
        df = self.database.read(
            self.name, self.keys[0], f"snapshot_no = {int(snapshot_no)}"
        )
        return df.select(*self.columns).toDF(*self.columns)

    def latest(self) -> DataFrame:
        """Return the latest complete snapshot, or an empty DataFrame if there is none."""
        [(snapshot_no,)] = self.database.query(
            f"SELECT MAX(snapshot_no) FROM {self.ledger} WHERE is_complete = 1"
        )
        return self.read(snapshot_no or 0)

    def _begin(self, label: str, query_time: datetime) -> tuple[int, str, bool]:
        [(max_snapshot_no,)] = self.database.query(
            f"SELECT MAX(snapshot_no) FROM {self.ledger}"
        )
        snapshot_no = (max_snapshot_no or 0) + 1
        self.database.query(
            f"INSERT INTO {self.ledger} VALUES (?, ?, ?, 0)",
            snapshot_no,
            label,
            query_time.isoformat(),
        )
        return snapshot_no, query_time.isoformat(), False
