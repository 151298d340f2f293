"""End-to-end tests of the daily CLI workflow, starting from synthetic CSV files."""

from datetime import date

import pytest

from footfall import cli, schemas
from footfall.catalog import QUERIES
from footfall.sources.run_lock import exclusive_run
from tests.messy import csv_line
from tests.support import (
    make_capacity_row,
    make_event,
    make_policy_row,
    collect_sorted_rows,
    write_tables,
)

DAY = "2024-02-01"


@pytest.fixture
def export(tmp_path):
    tables = {
        schemas.REGISTER: [
            make_event("a", "enter", f"{DAY} 10:00"),
            make_event("b", "enter", f"{DAY} 11:00"),
        ],
        schemas.POLICIES: [make_policy_row(DAY, True)],
        schemas.VENUE_CAPACITY: [make_capacity_row(DAY, 1)],
        schemas.PARTNER_CAPACITY: [],
    }
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    for table, rows in tables.items():
        (export_dir / f"{table}.csv").write_text(
            "\n".join(map(csv_line, [schemas.SCHEMAS[table].names, *rows]))
        )
    return export_dir


@pytest.fixture
def footfall(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and stdout."""
    return lambda *args: (cli.main(list(map(str, args))), capsys.readouterr().out)


def test_daily_workflow_end_to_end(spark, footfall, export, warehouse, tmp_path):
    warehouse_args = ("--warehouse", warehouse.root)
    assert footfall("daily", "--export", export, *warehouse_args) == (
        cli.EXIT_SUCCESS,
        "published version 5\nall checks passed\n",
    )
    assert (
        "|Venue 1 "
        in footfall(
            "sql", "SELECT venue_dummy_name FROM fact_daily_usage", *warehouse_args
        )[1]
    )

    changes_dir = write_tables(
        tmp_path / "changes",
        {schemas.CAPACITY_UPDATES: [(1, *make_capacity_row(DAY, -3))]},
    )
    assert (
        footfall("refresh", "--changes", changes_dir, *warehouse_args)[0]
        == cli.EXIT_SUCCESS
    )
    assert (
        footfall("backfill", "--first", DAY, "--last", DAY, *warehouse_args)[0]
        == cli.EXIT_SUCCESS
    )
    assert (
        footfall("correct", "--changes", changes_dir, *warehouse_args)[0]
        == footfall("names", *warehouse_args)[0]
        == cli.EXIT_SUCCESS
    )
    assert collect_sorted_rows(
        spark.table("analytics.fact_daily_usage").select("capacity")
    ) == [(-3,)]
    footfall("diff", "--since", 5, "--save", tmp_path / "diff", *warehouse_args)
    diff_df = spark.read.parquet(str(tmp_path / "diff"))
    assert collect_sorted_rows(diff_df.select("change", "excess_usage")) == [
        ("added", 5),
        ("removed", 1),
    ]

    exit_code, stdout = footfall("check", *warehouse_args)
    assert (
        exit_code == cli.EXIT_CHECKS_FAILED
        and "FAILED no_negative_venue_capacity" in stdout
    )
    assert (
        footfall("unused", "--keep", 1, *warehouse_args)[1].count(f"/{schemas.FACT}/")
        == 2
    )

    footfall(
        "run",
        "over_capacity_streaks",
        "--input",
        warehouse.root,
        "--save",
        tmp_path / "streaks",
    )
    streaks_df = spark.read.parquet(str(tmp_path / "streaks"))
    assert collect_sorted_rows(streaks_df.select("first_date", "total_excess")) == [
        (date(2024, 2, 1), 5)
    ]


def test_concurrent_run_and_rejected_export_have_distinct_exit_codes(
    footfall, export, warehouse
):
    daily_args = (
        "daily",
        "--strict",
        "--export",
        export,
        "--warehouse",
        warehouse.root,
    )
    with exclusive_run(warehouse):
        assert footfall(*daily_args)[0] == cli.EXIT_RUN_IN_PROGRESS
    (export / f"{schemas.PARTNER_CAPACITY}.csv").write_text(
        "date,partner_id\na line cut short on purpose"
    )
    assert footfall(*daily_args)[0] == cli.EXIT_EXPORT_REJECTED


def test_rejected_lines_are_counted_and_invalid_header_leaves_tables_unchanged(
    footfall, export, warehouse
):
    daily_args = ("daily", "--export", export, "--warehouse", warehouse.root)
    csv_path = export / f"{schemas.PARTNER_CAPACITY}.csv"
    csv_path.write_text("date,partner_id\na line cut short on purpose")
    assert (
        "REJECTED 1 lines of partner_capacity_csv: bad_fields"
        in footfall(*daily_args, "--stop-after", "load")[1]
    )
    csv_path.write_text("date,partner_id,places")
    assert footfall(*daily_args)[0] == cli.EXIT_EXPORT_REJECTED
    assert (
        warehouse.snapshot().version == 1
        and warehouse.read(schemas.REGISTER).count() == 2
    )


def test_list_prints_every_query_with_description(footfall):
    lines = footfall("list")[1].splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_rejects_unsupported_query_option(footfall, empty_dir):
    with pytest.raises(SystemExit):
        footfall("run", "member_visits", "--input", empty_dir, "--every", "1 minute")
