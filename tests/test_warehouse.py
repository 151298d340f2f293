"""Tests for table publishing, the run lock and the shared scratch directory."""

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from footfall.runtime.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from footfall.runtime.session import run_concurrently
from footfall.sources import warehouse as warehouse_module
from footfall.sources.run_lock import RunInProgressError, exclusive_run
from footfall.sources.warehouse import (
    NULL_PARTITION,
    CommitConflictError,
    Warehouse,
    collect_day_partitions,
)
from tests.support import create_dataframe, collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, "day date, value int")


def test_transaction_commits_tables_atomically(warehouse, rows):
    warehouse.publish("a", rows((MONDAY, 1)))
    with warehouse.transaction() as transaction:
        transaction.replace("a", rows((MONDAY, 2)))
        transaction.replace("b", transaction.read("a"))
        assert collect_sorted_rows(warehouse.read("a")) == [(MONDAY, 1)]
        assert not warehouse.snapshot().has("b")
    assert (
        collect_sorted_rows(warehouse.read("a"))
        == collect_sorted_rows(warehouse.read("b"))
        == [(MONDAY, 2)]
    )
    assert collect_sorted_rows(warehouse.snapshot(version=1).read("a")) == [(MONDAY, 1)]


def test_failed_write_aborts_transaction(spark, warehouse, rows):
    warehouse.publish("a", rows((MONDAY, 1)))
    with pytest.raises(
        Exception, match="disk full"
    ), warehouse.transaction() as transaction:
        transaction.replace("a", rows((MONDAY, 2)))
        transaction.replace(
            "b",
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "disk full").isNull()),
        )
    assert collect_sorted_rows(warehouse.read("a")) == [(MONDAY, 1)]
    with pytest.raises(LookupError):
        warehouse.read("b")


def test_concurrent_write_raises_commit_conflict(warehouse, rows):
    with pytest.raises(
        CommitConflictError
    ), warehouse.transaction() as stale_transaction:
        stale_transaction.replace("a", rows((MONDAY, 1)))
        warehouse.publish("a", rows((MONDAY, 2)))
    assert collect_sorted_rows(warehouse.read("a")) == [(MONDAY, 2)]


def test_replace_days_does_not_rewrite_other_partitions(warehouse, rows):
    warehouse.publish(
        "a", rows((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4)), "day"
    )
    previous_snapshot = warehouse.snapshot()
    partitions = {str(TUESDAY), str(WEDNESDAY), NULL_PARTITION}
    with warehouse.transaction() as transaction:
        transaction.replace_days("a", rows((TUESDAY, 5), (None, 6)), partitions)
    assert collect_sorted_rows(warehouse.read("a")) == [
        (None, 6),
        (MONDAY, 1),
        (TUESDAY, 5),
    ]
    assert warehouse.snapshot().days_written_since(previous_snapshot, "a") == partitions


def test_replace_days_rejects_rows_outside_target_partitions(warehouse, rows):
    warehouse.publish("a", rows((MONDAY, 1)), "day")
    with pytest.raises(
        ValueError, match=str(MONDAY)
    ), warehouse.transaction() as transaction:
        transaction.replace_days("a", rows((MONDAY, 2)), {str(TUESDAY)})


def test_extreme_partition_dates_round_trip(warehouse, rows):
    extreme_dates_df = rows(
        (date.min, 0), (date(1582, 10, 10), 0), (date.max, 0), (date.max, 1), (None, 0)
    )
    shifted_df = extreme_dates_df.withColumn("day", F.date_add("day", "value"))
    warehouse.publish("a", shifted_df, "day")
    actual_df = warehouse.snapshot().read(
        "a", collect_day_partitions(shifted_df, "day")
    )
    assert collect_sorted_rows(
        actual_df.select(F.unix_date("day"))
    ) == collect_sorted_rows(shifted_df.select(F.unix_date("day")))


def test_appends_are_compacted_without_rewriting_base_files(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS_PER_DAY", 2)
    base_files = warehouse.publish("a", rows((MONDAY, 0)), "day").inputFiles()
    with warehouse.transaction() as transaction:
        for value in range(1, 4):
            transaction.append("a", rows((MONDAY, value)))
    assert collect_sorted_rows(warehouse.read("a")) == [
        (MONDAY, value) for value in range(4)
    ]
    assert len(warehouse.snapshot().table("a").writes) == 2
    assert set(base_files) < set(warehouse.read("a").inputFiles())


def test_empty_append_does_not_create_new_version(warehouse, rows):
    warehouse.publish("a", rows((MONDAY, 0)))
    with warehouse.transaction() as transaction:
        transaction.append("a", rows())
    assert warehouse.snapshot().version == 1


def test_catalog_name_resolves_to_committed_rows_of_last_registered_warehouse(
    spark, tmp_path, warehouse, rows
):
    def read_from_new_session():
        return collect_sorted_rows(
            spark.newSession().table("analytics.fact_daily_usage")
        )

    warehouse.publish(
        "fact_daily_usage",
        rows((date(1582, 10, 10), 0), (MONDAY, 1), (TUESDAY, 2), (None, 3)),
        "day",
    )
    warehouse.publish_names()
    with warehouse.transaction() as transaction:
        transaction.replace_days(
            "fact_daily_usage", rows((MONDAY, 4)), {str(MONDAY), str(TUESDAY)}
        )
        assert read_from_new_session() == [
            (None, 3),
            (date(1582, 10, 10), 0),
            (MONDAY, 1),
            (TUESDAY, 2),
        ]
    assert read_from_new_session() == [(None, 3), (date(1582, 10, 10), 0), (MONDAY, 4)]

    other_warehouse = Warehouse(spark, str(tmp_path / "someone else's tables"))
    other_warehouse.publish_names()
    for expected_rows in ([], [(TUESDAY, 5)]):
        other_warehouse.publish("fact_daily_usage", rows(*expected_rows), "day")
        assert read_from_new_session() == expected_rows


def test_unused_folders_excludes_retained_versions_and_uncommitted_writes(
    warehouse, rows
):
    for value in range(3):
        warehouse.publish("a", rows((MONDAY, value)), "day")
    (oldest_write,) = warehouse.snapshot(version=1).table("a").writes
    with warehouse.transaction() as open_transaction:
        open_transaction.replace("b", rows((MONDAY, 0)))
        assert warehouse.unused_folders(keep_versions=2) == [
            f"{warehouse.root}/{oldest_write}"
        ]
        assert warehouse.unused_folders(keep_versions=5) == []


def test_warehouse_path_supports_spaces(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "our tables"))
    assert collect_sorted_rows(warehouse.publish("a", rows((MONDAY, 1)), "day")) == [
        (MONDAY, 1)
    ]


def test_run_lock_stays_exclusive_beyond_initial_lease(warehouse):
    with exclusive_run(warehouse, lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgressError), exclusive_run(
            warehouse, lease_seconds=2
        ):
            pass
    with exclusive_run(warehouse):
        pass


def test_stale_run_lock_expires(warehouse):
    warehouse.files.write(f"{warehouse.root}/_runs/1")
    with pytest.raises(RunInProgressError), exclusive_run(warehouse):
        pass
    time.sleep(1.1)
    with exclusive_run(warehouse, lease_seconds=1):
        pass


def test_intermediate_tables_persist_in_shared_dir_until_scope_exits(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert not file.exists()
    assert unscoped_df.count() == 3


def test_shared_dir_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
