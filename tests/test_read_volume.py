"""Tests for how many rows jobs read. All events and CSV lines are synthetic, and malformed ones are intentional."""

import pytest
from pyspark.sql import functions as F

from footfall import schemas
from footfall.ingest.parsing import ParsedFile
from footfall.models.fact import measure_usage
from footfall.plans import queries
from footfall.plans.event_ids import EventIdIndex
from footfall.plans.refresh import refresh_fact
from footfall.runtime.scratch import materialize
from footfall.runtime.sizing import SLICE_ROWS_KEY
from footfall.sources.export import CsvFile, InvalidHeaderError, read_export
from footfall.sources.tables import read_table
from footfall.sources.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    make_event,
    create_dataframe,
    make_policy_row,
    collect_sorted_rows,
    write_tables,
)
from tests.task_metrics import measure_peak_task_memory, collect_task_row_counts

DAY = "2024-02-01"

MATCH_SCHEMA = (
    "venue_id string, is_revolving boolean, event_timestamp_utc int,"
    " _id string, user_id string, event_name string, delta int"
)
EDGE_CASE_MATCHES = [
    (None, True, 1, "a", "ann", "enter", 1),
    (None, True, 1, "a", "ann", "enter", 1),
    (None, True, None, None, None, None, 0),
    (None, False, 1, "b", None, "enter", 1),
    (None, False, 2, "c", "", "enter", 1),
    (None, False, 2, "c", "", "enter", 1),
    ("v1", False, 3, "d", "ann", "leave", -1),
    ("v1", None, 4, "e", "ann", "enter", 1),
]


def count_rows_read(spark, action):
    return sum(task.read for task in collect_task_row_counts(spark, action))


def test_materialized_matches_are_read_about_once(spark):
    session, row_count = spark.newSession(), 40_000
    session.conf.set(SLICE_ROWS_KEY, "1000")
    session.conf.set("parquet.page.row.count.limit", "100")
    column_exprs = (
        "STRING(id % 101)",
        "id % 4 > 0",
        "id",
        "MD5(STRING(id))",
        "STRING(id % 7)",
        "'enter'",
        "1",
    )
    matches_df = (
        session.range(0, row_count, numPartitions=2)
        .selectExpr(*column_exprs)
        .toDF(*create_dataframe(spark, [], MATCH_SCHEMA).columns)
    )
    reread_count = (
        count_rows_read(
            session, lambda: measure_usage(matches_df, ["venue_id"]).collect()
        )
        - row_count
    )
    assert reread_count < 1.25 * row_count


@pytest.mark.parametrize("rules", [(False, True), (False,), (True,), ()])
def test_usage_handles_edge_case_matches_for_each_rule_combination(either_spark, rules):
    matches_df = create_dataframe(
        either_spark,
        [row for row in EDGE_CASE_MATCHES if row[1] in (*rules, None)],
        MATCH_SCHEMA,
    )
    expected_by_rule = {False: (None, False, 1, 3, None), True: (None, True, 0, 2, 2)}
    assert collect_sorted_rows(
        measure_usage(materialize(matches_df), ["venue_id"])
    ) == [expected_by_rule[rule] for rule in rules]


def test_quarantining_large_file_reads_only_rejected_lines(splitting_spark):
    lines = [f"2024-02-29,v{i},1" if i % 50 else "cut," for i in range(1000)]
    numbered_df = create_dataframe(
        splitting_spark, enumerate(lines), schemas.NUMBERED_LINES
    )
    parsed = ParsedFile(
        CsvFile(schemas.VENUE_CAPACITY, "date,venue_id,capacity_adults", numbered_df)
    )
    assert count_rows_read(splitting_spark, parsed.rejected_lines.collect) == 20
    assert collect_sorted_rows(parsed.line_counts) == [
        (schemas.VENUE_CAPACITY, 1000, 20)
    ]


def test_partitioned_materialize_does_not_sort_enlarge_tasks_or_modify_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    original_conf = session.conf.getAll
    materialized_dfs = []
    df = session.range(0, 900, numPartitions=3).selectExpr(
        "NULLIF(id % 3, 2) = 0 AS side", "id"
    )
    assert (
        measure_peak_task_memory(
            session, lambda: materialized_dfs.append(materialize(df, by="side"))
        )
        == 0
    )
    assert_tables_equal(materialized_dfs[0], df)
    assert collect_sorted_rows(
        materialized_dfs[0].filter("side").groupBy(F.spark_partition_id()).count()
    ) == [(0, 100), (1, 100), (2, 100)]
    assert session.conf.getAll == original_conf and not session.catalog.listTables(
        "global_temp"
    )


def test_invalid_header_fails_before_full_export_scan(spark, tmp_path):
    for table in schemas.RAW_TABLES:
        header = (
            "places"
            if table == schemas.PARTNER_CAPACITY
            else schemas.SCHEMAS[table].names[0]
        )
        (tmp_path / f"{table}.csv").mkdir()
        (tmp_path / f"{table}.csv" / "part-0").write_text(header + "\nx" * 1000)
        (tmp_path / f"{table}.csv" / "part-1").write_text("x\n" * 2000)

    def read_invalid_export():
        with pytest.raises(
            InvalidHeaderError, match=f"{schemas.PARTNER_CAPACITY}.csv.*'places'"
        ):
            read_export(spark, str(tmp_path))

    assert count_rows_read(spark, read_invalid_export) < 20


def test_header_detection_adds_no_scan_beyond_two_line_numbering_passes(
    spark, tmp_path
):
    (tmp_path / f"{schemas.REGISTER}.csv").write_text("_id" + "\nx" * 1000)
    assert (
        count_rows_read(
            spark, lambda: read_export(spark, str(tmp_path), [schemas.REGISTER])
        )
        < 2020
    )


def test_register_with_few_splits_is_scanned_once_for_table_and_once_for_index(
    splitting_spark, tmp_path
):
    events_df = splitting_spark.range(0, 1000, numPartitions=4).selectExpr(
        "STRING(id) AS _id", f"DATE '{DAY}' AS event_date_local"
    )
    with Warehouse(splitting_spark, str(tmp_path)).transaction() as transaction:
        id_index = EventIdIndex(transaction, schemas.STAGED_REGISTER)
        assert (
            count_rows_read(splitting_spark, lambda: id_index.replace(events_df))
            == 2000
        )


def write_tables_with_feed(target_dir, feed_events):
    tables = {
        schemas.REGISTER: [make_event("stored", "enter", f"{DAY} 09:00")],
        schemas.POLICIES: [make_policy_row(DAY, True)],
        schemas.REGISTER_FEED: [(seq, *row) for seq, row in enumerate(feed_events)],
    }
    return write_tables(target_dir, tables)


def test_refresh_scans_valid_feed_once_for_ids_and_once_for_events(
    spark, tmp_path, warehouse
):
    feed_events = [
        make_event(str(i % 200), "enter", f"{DAY} 10:00") for i in range(30_000)
    ]
    changes_dir = write_tables_with_feed(tmp_path / "changes", feed_events)
    queries.fact_incremental_refresh(
        spark, write_tables_with_feed(tmp_path / "raw", []), warehouse.root
    )
    change_dfs = [
        read_table(spark, changes_dir, table)
        for table in (schemas.REGISTER_FEED, schemas.CAPACITY_UPDATES)
    ]
    assert count_rows_read(
        spark, lambda: refresh_fact(warehouse, *change_dfs)
    ) < 2.5 * len(feed_events)
    assert collect_sorted_rows(
        warehouse.read(schemas.FACT).select("total_checkins")
    ) == [(201,)]


@pytest.mark.parametrize("others", [2, 200])
def test_existing_id_is_deduplicated_after_many_duplicate_and_null_ids(
    spark, tmp_path, others
):
    event_ids = [*["repeated", None, ""] * 1500, *map(str, range(others)), "stored"]
    input_dir = write_tables_with_feed(
        tmp_path,
        [make_event(event_id, "enter", f"{DAY} 10:00") for event_id in event_ids],
    )
    assert collect_sorted_rows(
        queries.fact_incremental_refresh(spark, input_dir).select("total_checkins")
    ) == [(others + 3,)]
