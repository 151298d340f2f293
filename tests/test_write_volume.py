"""Tests for shuffle volume, compression and file count when writing a large register."""

from pathlib import Path

import pyarrow.parquet as pq

from footfall import schemas
from footfall.plans.event_ids import EventIdIndex, index_table_name
from footfall.sources.warehouse import Warehouse
from tests.support import assert_tables_equal
from tests.task_metrics import collect_task_row_counts

TABLE = schemas.STAGED_REGISTER


def store_events(spark, warehouse_dir, day):
    """Write 20,000 events from eight partitions and return the stored table and per-task row counts."""
    events_df = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "MD5(STRING(id)) AS _id",
        f"DATE_ADD(DATE '2024-02-01', INT({day})) AS {schemas.DAY_COLUMNS[TABLE]}",
    )
    with Warehouse(spark, str(warehouse_dir)).transaction() as transaction:
        tasks = collect_task_row_counts(
            spark, lambda: EventIdIndex(transaction, TABLE).replace(events_df)
        )
    assert_tables_equal(transaction.read(TABLE), events_df)
    assert_tables_equal(
        transaction.read(index_table_name(TABLE)).select("_id"), events_df.select("_id")
    )
    return transaction.read(TABLE), tasks


def test_register_and_index_are_written_with_zstd_without_shuffle(
    splitting_spark, tmp_path
):
    _, tasks = store_events(splitting_spark, tmp_path, day="id DIV 2000")
    assert sum(task.shuffled_in for task in tasks) < 1000
    file_metadata = [
        pq.read_metadata(file) for file in Path(tmp_path).rglob("part-*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_events_are_repartitioned_by_day_to_limit_file_count(
    splitting_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("footfall.sources.warehouse.MAX_UNSHUFFLED_FILES", 2)
    stored_df, _ = store_events(splitting_spark, tmp_path, day="id % 10")
    assert len(stored_df.inputFiles()) == 10
