"""Tests for interruption, recovery and idempotency of the batch jobs that write to a warehouse."""

from datetime import date

import pytest

from footfall import schemas
from footfall.ingest.loading import REJECTED_LINES
from footfall.models import queries as models
from footfall.models.staging import stage_register
from footfall.plans import build, changes, queries, sql
from footfall.plans.daily_batch import run_daily_batch
from footfall.plans.event_ids import index_table_name
from footfall.plans.refresh import backfill_fact, apply_rule_corrections, refresh_fact
from footfall.quality import queries as quality
from footfall.quality.verdict import SOURCE_CHECK_REPORT, all_passed
from footfall.sources import warehouse as warehouse_module
from footfall.sources.export import ExportRejectedError
from footfall.sources.run_lock import RunInProgressError, exclusive_run
from footfall.sources.tables import read_table
from footfall.sources.warehouse import Snapshot
from tests.support import (
    assert_tables_equal,
    make_capacity_row,
    make_event,
    create_dataframe,
    make_policy_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

DAYS = ["2024-02-01", "2024-02-02", "2024-02-03", "2024-02-04"]


@pytest.fixture
def four_days(spark, tmp_path, warehouse):
    """Build a warehouse where venue v1 has one check-in and a capacity of 2 per day. Venue v2 has only policies."""
    tables = {
        schemas.REGISTER: [make_event(day, "enter", f"{day} 10:00") for day in DAYS],
        schemas.POLICIES: [
            make_policy_row(day, True, venue) for day in DAYS for venue in ("v1", "v2")
        ],
        schemas.VENUE_CAPACITY: [make_capacity_row(day, 2) for day in DAYS],
        schemas.PARTNER_CAPACITY: [make_capacity_row(day, 3, "p1") for day in DAYS],
    }
    queries.build_models(spark, write_tables(tmp_path / "raw", tables), warehouse.root)
    return warehouse


def create_sequenced_dataframe(spark, table, *rows):
    return create_dataframe(
        spark, [(seq, *row) for seq, row in enumerate(rows)], schemas.SCHEMAS[table]
    )


def read_peaks_and_capacities(warehouse):
    return [
        row[1:]
        for row in collect_sorted_rows(
            warehouse.read(schemas.FACT).select("local_date", "peak_usage", "capacity")
        )
    ]


def fail(*_):
    raise OSError("the cluster went away")


def test_daily_run_resumes_after_failure(spark, messy_dir, warehouse, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(build, "venue_dimension", fail)
        run_daily_batch(spark, messy_dir, warehouse.root)
    partial_snapshot = warehouse.snapshot()
    loaded_tables = {*schemas.RAW_TABLES, REJECTED_LINES}
    assert set(partial_snapshot.tables) == {
        *loaded_tables,
        *schemas.STAGED_TABLES,
        index_table_name(schemas.STAGED_REGISTER),
    }

    resumed_snapshot = run_daily_batch(spark, messy_dir, warehouse.root)
    assert all(
        resumed_snapshot.tables[name] == table
        for name, table in partial_snapshot.tables.items()
    )
    assert_tables_equal(
        resumed_snapshot.read(schemas.FACT), run_sql(sql.FACT_FROM_EXPORT, messy_dir)
    )
    assert not all_passed(resumed_snapshot.read(SOURCE_CHECK_REPORT))

    rerun_snapshot = run_daily_batch(spark, messy_dir, warehouse.root)
    for name in resumed_snapshot.tables:
        assert_tables_equal(rerun_snapshot.read(name), resumed_snapshot.read(name))


def test_stopped_run_is_not_resumed_with_different_export(
    spark, messy_dir, empty_dir, warehouse
):
    run_daily_batch(spark, messy_dir, warehouse.root, stop_after="load")
    staged_snapshot = run_daily_batch(
        spark, empty_dir, warehouse.root, stop_after="staging"
    )
    assert staged_snapshot.read(schemas.STAGED_REGISTER).isEmpty()


def test_strict_daily_run_publishes_only_rejected_lines(spark, messy_dir, warehouse):
    with pytest.raises(ExportRejectedError):
        run_daily_batch(spark, messy_dir, warehouse.root, strict=True)
    assert set(warehouse.snapshot().tables) == {REJECTED_LINES}


def test_concurrent_daily_run_on_same_warehouse_is_rejected(
    spark, messy_dir, warehouse
):
    with exclusive_run(warehouse), pytest.raises(RunInProgressError):
        run_daily_batch(spark, messy_dir, warehouse.root)


def test_refresh_rewrites_only_changed_partitions(spark, four_days):
    feed_df = create_sequenced_dataframe(
        spark,
        schemas.REGISTER_FEED,
        make_event("late", "enter", "2024-02-01 21:00"),
        make_event(DAYS[0], "enter", "2024-02-04 11:00"),
        make_event(None, "enter", "2024-02-04 11:00"),
    )
    updates_df = create_sequenced_dataframe(
        spark,
        schemas.CAPACITY_UPDATES,
        make_capacity_row(DAYS[2], 9),
        make_capacity_row(DAYS[2], 5, "a new venue"),
    )
    before = four_days.snapshot()
    for _ in range(2):
        refresh_fact(four_days, feed_df, updates_df)
        assert four_days.snapshot().days_written_since(before, schemas.FACT) == {
            DAYS[1],
            DAYS[2],
        }
        assert read_peaks_and_capacities(four_days) == [(1, 2), (2, 2), (1, 9), (1, 2)]
        assert four_days.read(changes.REJECTED_EVENTS).count() == 1
        venue_names = dict(
            collect_sorted_rows(
                four_days.read(schemas.DIM_VENUES).select(
                    "venue_id", "venue_dummy_name"
                )
            )
        )
        assert venue_names == {
            "v1": "Venue 1",
            "v2": "Venue 2",
            "a new venue": "Venue 3",
        }
    assert collect_sorted_rows(
        four_days.read(schemas.FACT).select("venue_dummy_name").distinct()
    ) == [("Venue 1",)]


def test_single_day_refresh_scans_two_policy_partitions_and_one_per_other_table(
    spark, four_days, monkeypatch
):
    scanned_paths = set()
    original_scan = Snapshot._scan
    monkeypatch.setattr(
        Snapshot,
        "_scan",
        lambda *args: scanned_paths.update(args[-1]) or original_scan(*args),
    )
    feed_df = create_sequenced_dataframe(
        spark, schemas.REGISTER_FEED, make_event("late", "enter", f"{DAYS[2]} 12:00")
    )
    refresh_fact(
        four_days, feed_df, create_sequenced_dataframe(spark, schemas.CAPACITY_UPDATES)
    )
    assert {
        (path.split("/")[0], path[-10:])
        for path in scanned_paths
        if path.count("/") == 2
    } == {
        (schemas.STAGED_POLICIES, DAYS[1]),
        *((table, DAYS[2]) for table in schemas.STAGED_TABLES),
    }


def test_rule_corrections_rewrite_only_affected_partitions(spark, four_days):
    policy_updates_df = create_sequenced_dataframe(
        spark,
        schemas.POLICY_UPDATES,
        (*make_policy_row(DAYS[3], False), False),
        (*make_policy_row(DAYS[3], True), True),
        (*make_policy_row(DAYS[2], True), True),
        (
            *make_policy_row(
                DAYS[2], True, partner="a successor", shares="across-locations"
            ),
            None,
        ),
        (*make_policy_row(DAYS[0], True, partner=None), False),
    )
    capacity_updates_df = create_sequenced_dataframe(
        spark,
        schemas.PARTNER_CAPACITY_UPDATES,
        make_capacity_row(DAYS[2], 8, "a successor"),
    )
    before = four_days.snapshot()
    for _ in range(2):
        assert apply_rule_corrections(
            four_days, policy_updates_df, capacity_updates_df
        ) == {DAYS[2], DAYS[3], "2024-02-05"}
        assert four_days.snapshot().days_written_since(before, schemas.FACT) == {
            DAYS[2],
            DAYS[3],
        }
        fact_df = four_days.read(schemas.FACT).selectExpr(
            "DAY(local_date)", "partner_dummy_name", "capacity"
        )
        assert collect_sorted_rows(fact_df) == [
            (1, "Partner 1", 2),
            (2, "Partner 1", 2),
            (3, "Partner 2", 8),
        ]
        venues_df = four_days.read(schemas.DIM_VENUES).selectExpr(
            "venue_dummy_name", "DAY(last_policy_date_utc)"
        )
        assert collect_sorted_rows(venues_df) == [("Venue 1", 3), ("Venue 2", 4)]


def test_catalog_tables_stay_readable_after_daily_run_and_refresh(
    spark, messy_dir, warehouse
):
    reader_session = spark.newSession()
    warehouse.publish_names()
    update_dfs = [
        read_table(spark, messy_dir, table)
        for table in (schemas.REGISTER_FEED, schemas.CAPACITY_UPDATES)
    ]
    for job in (
        lambda: run_daily_batch(spark, messy_dir, warehouse.root),
        lambda: refresh_fact(warehouse, *update_dfs),
    ):
        job()
        for schema_name, tables in schemas.CATALOG_SCHEMAS.items():
            for table in tables:
                assert_tables_equal(
                    reader_session.table(f"{schema_name}.{table}"),
                    warehouse.read(table),
                )


def test_backfill_updates_only_requested_date_range(spark, four_days):
    updates_df = create_sequenced_dataframe(
        spark,
        schemas.CAPACITY_UPDATES,
        *(make_capacity_row(day, 7) for day in DAYS),
        make_capacity_row(DAYS[1], None),
    )
    for _ in range(2):
        backfill_fact(four_days, date(2024, 2, 2), date(2024, 2, 3), updates_df)
        assert read_peaks_and_capacities(four_days) == [
            (1, 2),
            (1, None),
            (1, 7),
            (1, 2),
        ]
    with pytest.raises(ValueError, match="before it starts"):
        backfill_fact(four_days, date(2024, 2, 3), date(2024, 2, 2))


def test_feed_merge_is_incremental_and_idempotent(spark, messy_dir, warehouse):
    warehouse.publish(schemas.REGISTER, read_table(spark, messy_dir, schemas.REGISTER))
    feed_df = read_table(spark, messy_dir, schemas.REGISTER_FEED)
    for batch_df in (
        feed_df.filter("seq < 150"),
        feed_df.filter("seq >= 150"),
        feed_df,
    ):
        with warehouse.transaction() as transaction:
            changes.insert_new_events(
                transaction, schemas.REGISTER, changes.deduplicate_events(batch_df)
            )
            changes.quarantine_events(transaction, batch_df)
    expected = run_sql(sql.MERGED_REGISTER, messy_dir).drop_columns("inserted")
    assert_tables_equal(warehouse.read(schemas.REGISTER), expected)
    assert_tables_equal(
        warehouse.read(changes.REJECTED_EVENTS), feed_df.filter("_id IS NULL")
    )


def test_repeated_merges_preserve_initial_files_and_deduplicate_oldest_id(
    spark, four_days, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS_PER_DAY", 3)
    tables = schemas.STAGED_REGISTER, index_table_name(schemas.STAGED_REGISTER)
    initial_files = [set(four_days.read(table).inputFiles()) for table in tables]
    for index in range(8):
        duplicates = [
            make_event(event_id, "enter", "2024-09-01 10:00")
            for event_id in (DAYS[0], "new 0")
        ]
        feed_df = create_sequenced_dataframe(
            spark,
            schemas.REGISTER_FEED,
            make_event(f"new {index}", "enter", f"{DAYS[0]} 11:00"),
            *duplicates,
        )
        with four_days.transaction() as transaction:
            changes.insert_new_events(
                transaction,
                tables[0],
                stage_register(changes.deduplicate_events(feed_df)),
            )
    for table, files in zip(tables, initial_files):
        assert four_days.read(table).count() == len(DAYS) + 8
        assert (
            files < set(four_days.read(table).inputFiles())
            and len(four_days.snapshot().table(table).writes) <= 3
        )


def test_quarantine_keeps_distinct_events_with_same_sequence_number(spark, warehouse):
    for day in (DAYS[0], DAYS[1], DAYS[1]):
        with warehouse.transaction() as transaction:
            changes.quarantine_events(
                transaction,
                create_sequenced_dataframe(
                    spark, schemas.REGISTER_FEED, make_event(None, "enter", day)
                ),
            )
    assert warehouse.read(changes.REJECTED_EVENTS).count() == 2


def test_warehouse_queries_read_published_tables(spark, four_days):
    four_days.publish(
        schemas.FACT, four_days.read(schemas.FACT).replace(1, -1, "peak_usage")
    )
    assert quality.check_fact_values(spark, four_days.root).count() == len(DAYS)


def test_warehouse_staging_reads_from_raw_table(spark, warehouse):
    for row in (make_capacity_row(DAYS[0], 1), make_capacity_row(DAYS[0], 2)):
        warehouse.publish(
            schemas.VENUE_CAPACITY,
            create_dataframe(
                spark, [row, row], schemas.SCHEMAS[schemas.VENUE_CAPACITY]
            ),
        )
        assert collect_sorted_rows(
            models.stg_fct_venue_daily_capacity(spark, warehouse.root, warehouse.root)
        ) == [row]
