"""Tests for streaming queries with out-of-order events, multiple micro-batches and restarts."""

import random
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from footfall import schemas
from footfall.catalog import QUERIES
from footfall.models.inputs import InputTables
from footfall.models.staging import stage_register
from footfall.operators import probing
from footfall.plans.changes import REJECTED_EVENTS
from footfall.runtime.files import HadoopFileSystem
from footfall.sources import tables as input_tables
from footfall.sources import warehouse as warehouse_module
from footfall.sources.tables import stream_table
from footfall.sources.warehouse import Warehouse
from footfall.streaming import counters, day_close, queries
from tests.messy import generate_messy_tables
from tests.statements import STATEMENTS
from tests.support import (
    add_input_file,
    assert_tables_equal,
    make_capacity_row,
    make_event,
    make_policy_row,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

STREAMS = [name for name in STATEMENTS if name.startswith("stream_")]
DAY, NEXT_DAY = "2024-02-01", "2024-02-02"


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Provide a helper that streams events for a revolving venue with capacity 1 and returns the caught-up output."""
    tables = {
        schemas.POLICIES: [make_policy_row(DAY, True), make_policy_row(NEXT_DAY, True)],
        schemas.VENUE_CAPACITY: [
            make_capacity_row(DAY, 1),
            make_capacity_row(NEXT_DAY, 1),
        ],
    }
    input_dir = write_tables(tmp_path / "input", tables)

    def run_stream(stream, *events):
        if events:
            add_input_file(input_dir, schemas.REGISTER, events)
        return stream(spark, input_dir, warehouse.root)

    return run_stream


def get_checkpoint(warehouse):
    (checkpoint,) = (Path(urlparse(warehouse.root).path) / "_checkpoints").iterdir()
    return checkpoint


@pytest.mark.parametrize("name", STREAMS)
def test_output_matches_reference_sql_after_each_out_of_order_batch(
    spark, tmp_path, warehouse, monkeypatch, name
):
    """The second batch probes with an undersized Bloom filter; the third uses a key list and triggers compaction."""
    monkeypatch.setattr(probing, "MAX_LISTED_KEYS", 25)
    monkeypatch.setattr(probing, "BLOOM_WORDS", 2)
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS_PER_DAY", 2)
    source = (
        schemas.REGISTER_FEED if name == "stream_register_ingest" else schemas.REGISTER
    )
    tables = generate_messy_tables(seed=2)
    events = tables.pop(source)
    random.Random(0).shuffle(events)
    input_dir = write_tables(tmp_path / "input", tables)
    midpoint = len(events) // 2
    for batch in (events[:midpoint], events[midpoint:-5], events[-5:]):
        add_input_file(input_dir, source, batch)
        assert_tables_equal(
            QUERIES[name](spark, input_dir, warehouse.root),
            run_sql(STATEMENTS[name], input_dir),
        )


def test_batch_failing_before_commit_is_reprocessed(deliver, monkeypatch):
    stream = queries.stream_live_occupancy
    deliver(stream, make_event("a", "enter", f"{DAY} 10:00"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(HadoopFileSystem, "create_once", lambda *_: False)
        deliver(stream, make_event("b", "enter", f"{DAY} 11:00"))
    assert collect_sorted_rows(deliver(stream).select("enters")) == [(2,)]


@pytest.mark.parametrize(
    ("stream", "count"),
    [
        (queries.stream_live_occupancy, "enters"),
        (queries.stream_source_checks, "events"),
    ],
)
def test_replaying_committed_batch_is_idempotent(deliver, warehouse, stream, count):
    deliver(stream, make_event("a", "enter", f"{DAY} 10:00"))
    for commit_file in (get_checkpoint(warehouse) / "commits").iterdir():
        commit_file.unlink()
    assert collect_sorted_rows(
        deliver(stream, make_event("b", "enter", f"{DAY} 11:00"))
        .select(count)
        .distinct()
    ) == [(2,)]


def test_restart_fails_when_checkpoint_is_missing(deliver, warehouse, tmp_path):
    deliver(queries.stream_checkin_windows, make_event("a", "enter", f"{DAY} 10:00"))
    get_checkpoint(warehouse).rename(tmp_path / "mislaid")
    with pytest.raises(RuntimeError, match="checkpoint"):
        deliver(
            queries.stream_checkin_windows, make_event("b", "enter", f"{DAY} 11:00")
        )


def test_running_stream_loads_policies_for_new_days(spark, tmp_path, warehouse):
    input_dir = write_tables(tmp_path / "input", {})
    events_df = stage_register(stream_table(spark, input_dir, schemas.REGISTER))
    query = counters.live_occupancy(
        events_df, lambda: InputTables(spark, input_dir)
    ).start(warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        add_input_file(input_dir, schemas.POLICIES, [make_policy_row(DAY, True)])
        add_input_file(
            input_dir, schemas.REGISTER, [make_event("a", "enter", f"{DAY} 10:00")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        warehouse.read(counters.LIVE_OCCUPANCY).select("occupancy")
    ) == [(1,)]


def test_late_leave_event_retracts_alert(deliver):
    stream = queries.stream_capacity_alerts
    alerts_df = deliver(
        stream,
        make_event("a", "enter", f"{DAY} 10:00"),
        make_event("c", "enter", f"{DAY} 12:00"),
    )
    assert collect_sorted_rows(alerts_df.select("event_id")) == [("c",)]
    assert deliver(stream, make_event("b", "leave", f"{DAY} 11:00")).isEmpty()


def test_late_enter_event_rematches_leave_across_midnight(deliver):
    stream = queries.stream_member_visits
    deliver(stream, make_event("c", "leave", f"{NEXT_DAY} 02:00"))
    assert collect_sorted_rows(
        deliver(stream, make_event("a", "enter", f"{DAY} 23:00")).select(
            "enter_id", "leave_id"
        )
    ) == [("a", "c")]
    visits_df = deliver(stream, make_event("b", "enter", f"{NEXT_DAY} 01:00"))
    assert collect_sorted_rows(visits_df.select("enter_id", "leave_id")) == [
        ("a", None),
        ("b", "c"),
    ]


def test_batch_rewrites_only_affected_partitions(deliver, warehouse):
    deliver(queries.stream_fact_daily_usage, make_event("a", "enter", f"{DAY} 10:00"))
    previous_snapshot = warehouse.snapshot()
    deliver(queries.stream_fact_daily_usage, make_event("b", "enter", f"{DAY} 20:00"))
    assert warehouse.snapshot().days_written_since(previous_snapshot, schemas.FACT) == {
        NEXT_DAY
    }


def test_bloom_filter_false_positives_leave_groups_unchanged(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(probing, "BLOOM_WORDS", 1)
    partners = [f"p{i}" for i in range(2 * probing.MAX_LISTED_KEYS)]
    tables = {
        schemas.POLICIES: [
            make_policy_row(DAY, True),
            *(make_policy_row(DAY, True, "busy", partner) for partner in partners),
        ],
        schemas.VENUE_CAPACITY: [make_capacity_row(DAY, 5)],
    }
    input_dir = write_tables(tmp_path / "input", tables)
    name = "stream_fact_daily_usage"
    for venue in ("v1", "busy"):
        add_input_file(
            input_dir,
            schemas.REGISTER,
            [make_event(venue, "enter", f"{DAY} 10:00", venue=venue)],
        )
        assert_tables_equal(
            QUERIES[name](spark, input_dir, warehouse.root),
            run_sql(STATEMENTS[name], input_dir),
        )


def test_feed_rows_with_null_id_are_rejected(spark, messy_dir, warehouse):
    queries.stream_register_ingest(spark, messy_dir, warehouse.root)
    assert_tables_equal(
        warehouse.read(REJECTED_EVENTS),
        run_sql("FROM register_feed WHERE _id IS NULL", messy_dir),
    )


def test_day_is_closed_once_and_late_events_are_quarantined(deliver, warehouse):
    def run_day_close(*events):
        return collect_sorted_rows(
            deliver(queries.stream_day_close, *events).select(
                "local_date", "total_checkins"
            )
        )

    clock_skew_event = make_event(
        "fast clock", "leave", "2024-06-01 10:00", recorded=f"{DAY} 10:00"
    )
    far_future_event = make_event("broken clock", "leave", "2999-01-01 00:00")
    assert (
        run_day_close(
            make_event("a", "enter", f"{DAY} 10:00"), clock_skew_event, far_future_event
        )
        == []
    )
    grace_period_event = make_event(
        "b", "enter", f"{DAY} 19:00", recorded=f"{DAY} 20:59"
    )
    assert run_day_close(
        grace_period_event, make_event("c", "enter", f"{DAY} 21:00")
    ) == [(date(2024, 2, 1), 2)]
    closed_rows = run_day_close(
        make_event("late", "enter", f"{DAY} 11:00"),
        make_event("d", "enter", f"{NEXT_DAY} 22:00"),
    )
    assert closed_rows == [(date(2024, 2, 1), 2), (date(2024, 2, 2), 1)]
    assert collect_sorted_rows(
        warehouse.read(day_close.SET_ASIDE_EVENTS).select("_id", "reason")
    ) == [("late", "late")]


def test_backlog_closes_same_days_regardless_of_batch_size_limit(
    spark, tmp_path, messy_dir, monkeypatch
):
    tables = generate_messy_tables()
    events = sorted(tables.pop(schemas.REGISTER), key=lambda row: row[2] or "")
    input_dir = write_tables(tmp_path / "by venue", tables)
    for offset in range(0, len(events), 200):
        add_input_file(input_dir, schemas.REGISTER, events[offset : offset + 200])
    baseline_warehouse, limited_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at once", "limited")
    )
    queries.stream_day_close(spark, messy_dir, baseline_warehouse.root)
    monkeypatch.setattr(input_tables, "MAX_BATCH_BYTES", 1)
    queries.stream_day_close(spark, input_dir, limited_warehouse.root)
    for table in (
        day_close.CLOSED_USAGE,
        day_close.OPEN_EVENTS,
        day_close.SET_ASIDE_EVENTS,
    ):
        assert_tables_equal(
            limited_warehouse.read(table), baseline_warehouse.read(table)
        )

    late_predicate = (
        "created_at >= (event_timestamp + INTERVAL 4 HOUR)::DATE + INTERVAL 21 HOUR"
    )
    expected = run_sql(
        f"SELECT _id FROM {schemas.REGISTER} WHERE event_timestamp IS NULL OR {late_predicate}",
        input_dir,
    )
    assert_tables_equal(
        limited_warehouse.read(day_close.SET_ASIDE_EVENTS).select("_id"), expected
    )


@pytest.mark.parametrize("ahead", ["2999-01-01 10:00", "2025-02-01 10:00"])
def test_future_dated_event_stays_pending_and_does_not_close_days(
    deliver, warehouse, ahead
):
    stream = queries.stream_day_close
    assert deliver(stream, make_event("first", "enter", ahead)).isEmpty()
    assert deliver(
        stream,
        make_event("a", "enter", f"{DAY} 10:00"),
        make_event("again", "enter", ahead),
    ).isEmpty()
    closed_df = deliver(
        stream,
        make_event("b", "enter", f"{DAY} 12:00"),
        make_event("c", "enter", f"{NEXT_DAY} 10:00"),
    )
    assert collect_sorted_rows(closed_df.select("local_date", "total_checkins")) == [
        (date(2024, 2, 1), 2)
    ]
    assert collect_sorted_rows(warehouse.read(day_close.OPEN_EVENTS).select("_id")) == [
        ("again",),
        ("c",),
        ("first",),
    ]
    assert warehouse.read(day_close.SET_ASIDE_EVENTS).isEmpty()


def test_clock_skew_at_one_venue_does_not_close_days(deliver):
    def make_events(timestamp, *venues):
        return [
            make_event(f"{timestamp} {venue} {n}", "enter", timestamp, venue=venue)
            for venue in venues
            for n in range(4)
        ]

    assert deliver(
        queries.stream_day_close,
        *make_events(f"{DAY} 10:00", "v1", "v2"),
        *make_events(f"{NEXT_DAY} 10:00", "v3"),
    ).isEmpty()
    closed_df = deliver(
        queries.stream_day_close,
        *make_events(f"{DAY} 12:00", "v1"),
        *make_events(f"{NEXT_DAY} 04:00", "v2"),
    )
    assert collect_sorted_rows(closed_df.select("local_date", "total_checkins")) == [
        (date(2024, 2, 1), 8)
    ]


def test_event_with_null_timestamp_does_not_close_days(deliver, warehouse):
    null_timestamp_event = (
        "timeless",
        "ann",
        "v1",
        datetime(2024, 2, 9),
        None,
        "enter",
        "member",
        "scan",
    )
    assert deliver(
        queries.stream_day_close,
        make_event("a", "enter", f"{DAY} 10:00"),
        null_timestamp_event,
    ).isEmpty()
    assert collect_sorted_rows(
        warehouse.read(day_close.SET_ASIDE_EVENTS).select("_id", "reason")
    ) == [("timeless", "no_time")]


def test_day_close_accounts_for_every_event(spark, tmp_path, messy_dir, warehouse):
    closed_df = queries.stream_day_close(spark, messy_dir, warehouse.root)
    excluded_event_tables = [day_close.SET_ASIDE_EVENTS, day_close.OPEN_EVENTS]
    excluded_ids = [
        row["_id"]
        for table in excluded_event_tables
        for row in warehouse.read(table).collect()
    ]
    assert len(excluded_ids) == len(set(excluded_ids))

    tables = generate_messy_tables()
    tables[schemas.REGISTER] = [
        row for row in tables[schemas.REGISTER] if row[0] not in excluded_ids
    ]
    assert_tables_equal(
        closed_df, InputTables(spark, write_tables(tmp_path / "in_time", tables)).fact
    )
    assert not closed_df.isEmpty()
