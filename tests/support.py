"""Helpers for writing small input tables and comparing results against DuckDB."""

import math
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.schemas import NUMBERED_LINES, SCHEMAS
from footfall.sources.export import FILE_NAMES

INPUT_SCHEMAS = SCHEMAS | dict.fromkeys(FILE_NAMES.values(), NUMBERED_LINES)


def make_event(
    event_id: str,
    name: str,
    event_time: str,
    user: str | None = "ann",
    venue: str = "v1",
    recorded: str = "",
) -> tuple:
    """Build a register row. Timestamps are ISO strings in UTC; `recorded` defaults to `event_time`."""
    timestamps = datetime.fromisoformat(recorded or event_time), datetime.fromisoformat(
        event_time
    )
    return (event_id, user, venue, *timestamps, name, "member", "scan")


def make_policy_row(
    day: str,
    is_revolving: bool,
    venue: str = "v1",
    partner: str = "p1",
    shares: str = "per-venue",
    kind: str = "pool",
) -> tuple:
    return (date.fromisoformat(day), partner, venue, shares, kind, is_revolving)


def make_capacity_row(day: str, capacity: int | None, owner_id: str = "v1") -> tuple:
    return (date.fromisoformat(day), owner_id, capacity)


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to `data_dir`. Tables missing from `tables` are written empty."""
    for name in INPUT_SCHEMAS:
        add_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def add_input_file(data_dir: Path | str, name: str, rows: Iterable[tuple]) -> None:
    """Add a part file to an input table atomically, since a streaming query may be watching the directory."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    temp_path = table_dir / ".draft"
    pq.write_table(create_arrow_table(rows, INPUT_SCHEMAS[name]), temp_path)
    temp_path.rename(table_dir / f"part-{part_number:03}.parquet")


def read_rows(data_dir: str, name: str) -> list[tuple]:
    return collect_sorted_rows(pq.read_table(Path(data_dir) / f"{name}.parquet"))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": "2"}) as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted
