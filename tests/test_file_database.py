"""Test the file-backed SQLite database shared by the driver and executors in cluster mode."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, spark_partition_id, unix_micros

from millrace.session import compute
from millrace.sources.sql import Database, export_table
from millrace.streaming.snapshots import SnapshotTable
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def database(spark, as_cluster):
    """Return a cluster-mode embedded database with an empty `numbers` table."""
    database = Database.embedded(spark)
    database.ensure_table("numbers", "id BIGINT")
    return database


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_tasks_write_and_read_single_file_in_shared_dir(
    spark, as_cluster, monkeypatch, tmp_path, scheme
):
    shared_dir = tmp_path / "100% shared"
    monkeypatch.setattr(
        "millrace.session.shared_folder", lambda _: f"{scheme}{shared_dir}"
    )
    database = replace(Database.embedded(spark), rows_per_read=100, connections=4)
    database.ensure_table("numbers", "id BIGINT")
    database.append(spark.range(0, 1_000, 1, 6), "numbers")
    df = database.read("numbers")
    assert_same_rows(df, [(n,) for n in range(1_000)])
    assert df.select(spark_partition_id()).distinct().count() == 4
    assert len(list(shared_dir.glob("database-*/data.sqlite"))) == 1


def test_rejects_unmounted_shared_dir(spark, as_cluster, monkeypatch, tmp_path):
    mount_key = "fs.viewfs.mounttable.unmounted.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, f"file://{tmp_path}")
    monkeypatch.setattr(
        "millrace.session.shared_folder", lambda _: "viewfs://unmounted/shared"
    )
    with pytest.raises(RuntimeError, match="a database that executors can reach"):
        Database.embedded(spark)


def test_retried_tasks_do_not_insert_duplicates(spark, database, monkeypatch):
    monkeypatch.setattr(
        "millrace.sources.sql.compute", lambda df: (compute(df), compute(df))
    )
    for _ in range(2):
        database.append(spark.range(0, 6, 1, 3), "numbers")
    assert_same_rows(database.read("numbers"), [(n,) for n in range(6)] * 2)


def test_failed_task_rolls_back_inserts(spark, database):
    database.ensure_table("small", "id BIGINT CHECK (id < 5)")
    with pytest.raises(PySparkException, match="CHECK constraint"):
        database.append(spark.range(0, 6, 1, 1), "small")
    assert database.read("small").isEmpty()


def test_timestamp_round_trip_preserves_instant(spark, database):
    instant = datetime(2022, 11, 6, 8, 30, 0, 250, UTC)
    times_df = spark.createDataFrame([(instant,), (None,)], "seen timestamp")
    database.ensure_table("times", "seen TIMESTAMP")
    database.append(times_df, "times")
    micros = unix_micros("seen")
    assert_same_rows(
        database.read("times").select(micros), collect_rows(times_df.select(micros))
    )


def test_table_of_unknown_size_is_not_broadcast(spark, database, capsys):
    spark.range(3).join(database.read("numbers"), "id", "left_anti").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_interrupted_snapshot_is_written_exactly_once(spark, database, monkeypatch):
    table = SnapshotTable(database, "snapshots", {"id": "BIGINT"}, ["id"])
    table.append(spark.range(2), "first")
    original_append = type(database).append

    def interrupted_append(self, df, table_name):
        original_append(self, df.filter("id < 3"), table_name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(type(database), "append", interrupted_append)
        table.append(spark.range(5), "second")
    assert table.latest().count() == 2
    table.append(spark.range(5), "second")
    table.append(spark.range(9), "second")
    counts_df = database.read(table.name).groupBy("snapshot_no", "query_time").count()
    assert_same_rows(counts_df.drop("query_time"), [(1, 2), (2, 5)])


def test_auto_created_table_exports_all_rows_and_column_metadata(
    spark, database, tmp_path
):
    keys = [None, None, -(2**63), 2**63 - 1, 7, 7, *range(30)]
    staff = [(str(key), key, 0.5) for key in keys]
    database.append(
        spark.createDataFrame(staff, "name string, `order` long, pay double"), "staff"
    )
    exported_df = export_table(
        replace(database, rows_per_read=2), "staff", str(tmp_path)
    )
    assert_same_rows(exported_df, staff)
    assert_same_rows(
        spark.read.json(f"{tmp_path}/columns").select(
            "position", "name", "type", "nullable"
        ),
        [
            (1, "name", "VARCHAR", True),
            (2, "order", "BIGINT", True),
            (3, "pay", "DOUBLE PRECISION", True),
        ],
    )


def test_range_query_on_auto_created_table_uses_index(spark, database):
    database.append(spark.range(0).selectExpr("'' AS name", "id"), "fresh")
    assert database.read("fresh").dtypes == [("name", "string"), ("id", "bigint")]
    [plan_step] = database.query(
        "EXPLAIN QUERY PLAN SELECT * FROM fresh WHERE id > 1 AND id <= 5"
    )
    assert "USING INDEX" in plan_step[-1]


def test_nan_and_infinity_stay_distinct_from_null(spark, database):
    values = [float("nan"), float("inf"), float("-inf"), 5e-324, None]
    database.append(spark.createDataFrame(zip(values), "x double"), "doubles")
    stored_values = [row.x for row in database.read("doubles").collect()]
    assert sorted(map(repr, stored_values)) == sorted(map(repr, values))


def test_rejects_unsupported_column_type(spark, database):
    with pytest.raises(TypeError, match="ids"):
        database.append(spark.range(1).select(array("id").alias("ids")), "lists")
