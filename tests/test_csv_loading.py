"""Tests for CSV parsing and ingestion. All lines are synthetic, and malformed ones are intentional."""

import csv
import gzip
import random
from datetime import date, datetime

import pytest

from footfall import schemas
from footfall.ingest import queries
from footfall.ingest.loading import REJECTED_LINES
from footfall.ingest.parsing import ParsedFile
from footfall.sources.export import CsvFile, InvalidHeaderError, read_text_lines
from tests.messy import csv_line
from tests.support import (
    make_capacity_row,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    write_tables,
)

DAY = date(2024, 2, 29)

CAPACITY_LINES = {
    "2024-02-29,v1,12": (DAY, "v1", 12),
    '"2024-02-29","a,""b""","-007"': (DAY, 'a,"b"', -7),
    ',"",': (None, None, None),
    ", NaN ,-2147483648": (None, " NaN ", -2147483648),
    ',"""",0': (None, '"', 0),
    "2024-02-29,v1": "bad_fields",
    "2024-02-29,v1,1,": "bad_fields",
    '2024-02-29,"v1,1': "bad_fields",
    '2024-02-29,v"1,1': "bad_fields",
    '2024-02-29,"v"1,1': "bad_fields",
    " ": "bad_fields",
    "2023-02-29,v1,1": "bad_value",
    "2024-2-9,v1,1": "bad_value",
    "0000-01-01,v1,1": "bad_value",
    "2024-02-29 ,v1,1": "bad_value",
    ",v1,2147483648": "bad_value",
    ",v1,12.5": "bad_value",
    ",v1,+12": "bad_value",
    ",v1, 12": "bad_value",
    ",v1,١٢": "bad_value",
}

TIMESTAMPS = {
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T02:30:00.5Z": datetime(2024, 3, 10, 2, 30, 0, 500000),
    "0001-01-01 23:59:59.000001": datetime(1, 1, 1, 23, 59, 59, 1),
    "2024-03-10 24:00:00": None,
    "2024-03-10 23:59:60": None,
    "2024-03-10 02:30": None,
    "2024-03-10 02:30:00.1234567": None,
    "2024-03-10 02:30:00+04:00": None,
    "10/03/2024 02:30:00": None,
}


def parse_csv_lines(spark, table, lines):
    header = ",".join(schemas.SCHEMAS[table].names)
    return ParsedFile(
        CsvFile(
            table,
            header,
            create_dataframe(
                spark, enumerate([header, *lines, ""]), schemas.NUMBERED_LINES
            ),
        )
    )


def test_each_line_is_parsed_exactly_or_rejected_with_reason(spark):
    parsed = parse_csv_lines(spark, schemas.VENUE_CAPACITY, CAPACITY_LINES)
    expected_reasons = {
        line: outcome
        for line, outcome in CAPACITY_LINES.items()
        if isinstance(outcome, str)
    }
    assert (
        dict(collect_sorted_rows(parsed.rejected_lines.select("line", "reason")))
        == expected_reasons
    )
    assert collect_sorted_rows(parsed.accepted_rows) == sort_rows(
        CAPACITY_LINES[line] for line in CAPACITY_LINES - expected_reasons.keys()
    )


def test_timestamp_parsing_is_strict(spark):
    parsed = parse_csv_lines(
        spark, schemas.REGISTER, [f"{text},,,,{text},,," for text in TIMESTAMPS]
    )
    actual = dict(
        collect_sorted_rows(parsed.accepted_rows.select("_id", "event_timestamp"))
    )
    assert actual == {text: value for text, value in TIMESTAMPS.items() if value}


def test_unrecognized_boolean_parses_as_null_without_rejecting_row(spark):
    expected = {
        "TRUE": True,
        " t ": True,
        "Yes": True,
        "1": True,
        "n": False,
        "0": False,
        "maybe": None,
        "\ty": None,
    }
    parsed = parse_csv_lines(
        spark, schemas.POLICIES, [f",,,,{text},{text}" for text in expected]
    )
    assert (
        dict(
            collect_sorted_rows(
                parsed.accepted_rows.select("venue_type", "is_revolving")
            )
        )
        == expected
    )


def test_deduplication_keeps_entire_first_valid_row_per_id(spark):
    parsed = parse_csv_lines(
        spark,
        schemas.REGISTER,
        ["a,first,,never,,,,", "a,,v1,,,,,", "a,third,v0,,,,,", ",,,,,,,"],
    )
    assert collect_sorted_rows(
        parsed.accepted_rows.select("_id", "user_id", "venue_id")
    ) == [("a", None, "v1")]
    assert collect_sorted_rows(parsed.rejected_lines.select("line_no", "reason")) == [
        (1, "bad_value"),
        (4, "missing_id"),
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('",a \\\t é🏊', k=rng.randint(1, 8))) for _ in range(500)
    ] + ['x",' * 100_000]
    rows = [(DAY, text, index) for index, text in enumerate(texts)]
    assert collect_sorted_rows(
        parse_csv_lines(
            spark, schemas.VENUE_CAPACITY, map(csv_line, rows)
        ).accepted_rows
    ) == sort_rows(rows)


def test_columns_are_mapped_by_header_name(spark, tmp_path):
    with open(
        tmp_path / f"{schemas.POLICIES}.csv", "w", encoding="utf-8-sig", newline=""
    ) as file:
        columns = [
            "venue_id",
            "partner_id",
            "date",
            "is_revolving",
            "venue_type",
            "access_distribution",
        ]
        csv.writer(file, quoting=csv.QUOTE_ALL).writerows(
            [columns, ["v1", "p1", DAY, "no", "", "per-venue"], columns]
        )
    assert collect_sorted_rows(queries.ingest_policies_csv(spark, str(tmp_path))) == [
        (DAY, "p1", "v1", "per-venue", None, False)
    ]


@pytest.fixture(params=["text", "collected"])
def export_of(request, tmp_path):
    """Provide a factory for exports with the given register lines, as a CSV file or a table of numbered lines."""

    def write_export(*lines):
        if request.param == "text":
            (tmp_path / f"{schemas.REGISTER}.csv").write_text("\n".join(lines))
        return write_tables(tmp_path, {"register_csv": list(enumerate(lines, start=5))})

    return write_export


def test_header_is_case_insensitive_and_missing_columns_are_null(spark, export_of):
    header = "VENUE_ID,_Id,Event_Timestamp"
    register_df = queries.ingest_register_csv(
        spark, export_of(header, "v1,a,2024-02-29 10:00:00", header, "v2,b")
    )
    assert collect_sorted_rows(register_df) == [
        ("a", None, "v1", None, datetime(2024, 2, 29, 10), None, None, None)
    ]


@pytest.mark.parametrize(
    ("header", "column"),
    [
        ("_id,user_id,gate", "gate"),
        ("_id,user_id,USER_ID", "user_id"),
        ("user_id,venue_id", "_id"),
    ],
)
def test_invalid_header_reports_column_and_leaves_tables_unchanged(
    spark, export_of, warehouse, header, column
):
    with pytest.raises(InvalidHeaderError, match=f"register.*'{column}'"):
        queries.ingest_raw_tables(spark, export_of(header, "a,b,c"), warehouse.root)
    assert warehouse.snapshot().version == 0


def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path):
    lines = [f"line {i}" for i in range(3000)]
    (tmp_path / "part-0").write_text("\n".join(lines[:2000]))
    (tmp_path / "part-1.gz").write_bytes(
        gzip.compress("\n".join(lines[2000:2500]).encode())
    )
    (tmp_path / "part-2").write_text("")
    (tmp_path / "part-3").write_text("\n".join(lines[2500:]) + "\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    assert collect_sorted_rows(read_text_lines(session, str(tmp_path))) == list(
        enumerate(lines, start=1)
    )


@pytest.mark.parametrize("name", ["b", "b.gz", "b [1] {%20+#?*é}"])
def test_header_is_first_non_empty_line_across_part_files(spark, tmp_path, name):
    csv_dir = tmp_path / "an export" / f"{schemas.REGISTER}.csv"
    csv_dir.mkdir(parents=True)
    content = (
        "\ufeff" + "\r\n" * 2000 + "VENUE_ID,_ID\n,a\n" + "v1,a\n" * 2000 + "v2,\n"
    ).encode()
    (csv_dir / "a0").write_text("")
    (csv_dir / "a1").write_text("\n\n")
    (csv_dir / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    (csv_dir / "c").write_text("v3,b\n" * 4000 + "VENUE_ID,_ID\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    register_df = queries.ingest_register_csv(session, str(csv_dir.parent))
    assert collect_sorted_rows(register_df.select("_id", "venue_id")) == [
        ("a", None),
        ("b", "v3"),
    ]


def test_empty_csv_file_produces_empty_table(spark, tmp_path):
    (tmp_path / f"{schemas.REGISTER}.csv").write_text("")
    assert queries.ingest_register_csv(spark, str(tmp_path)).isEmpty()


def test_missing_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"{schemas.REGISTER}.csv"):
        queries.ingest_register_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("policy_line", "replaced", "places"), [(",,,,,maybe", True, 2), ("cut,", False, 1)]
)
def test_strict_load_replaces_all_tables_or_none(
    spark, tmp_path, warehouse, policy_line, replaced, places
):
    tables = {
        schemas.VENUE_CAPACITY: [make_capacity_row("2024-02-29", 1)],
        "venue_capacity_csv": [(1, "2024-02-29,v1,2")],
        "policies_csv": [(1, policy_line)],
    }
    report_df = queries.ingest_all_or_nothing(
        spark, write_tables(tmp_path / "export", tables), warehouse.root
    )
    assert {row.replaced for row in report_df.collect()} == {replaced}
    assert collect_sorted_rows(warehouse.read(schemas.VENUE_CAPACITY)) == [
        (DAY, "v1", places)
    ]


def test_loading_one_file_preserves_quarantined_lines_of_other_files(
    spark, tmp_path, warehouse
):
    export_dir = write_tables(
        tmp_path / "export",
        {"register_csv": [(1, "cut,")], "policies_csv": [(1, "also cut,")]},
    )
    for ingest in (
        queries.ingest_register_csv,
        queries.ingest_policies_csv,
        queries.ingest_policies_csv,
    ):
        ingest(spark, export_dir, warehouse.root)
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES).select("line")) == [
        ("also cut,",),
        ("cut,",),
    ]
