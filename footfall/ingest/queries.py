"""CSV export ingestion queries. Each publishes to `output_dir`, or to a temporary warehouse if it is omitted."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.ingest.loading import (
    REJECTED_LINES,
    reconcile_line_counts,
    load_export,
    read_rejected_lines,
    replace_quarantine,
)
from footfall.ingest.parsing import parse_export
from footfall.operators.counting import count_table_rows
from footfall.operators.keyed import union_all
from footfall.runtime.session import run_concurrently
from footfall.schemas import (
    PARTNER_CAPACITY,
    POLICIES,
    RAW_TABLES,
    REGISTER,
    VENUE_CAPACITY,
)
from footfall.sources.tables import read_table
from footfall.sources.warehouse import Snapshot, Warehouse


def ingest_register_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw register table from its CSV file, keeping the first line per event id."""
    return _load(spark, data_dir, output_dir, [REGISTER]).read(REGISTER)


def ingest_policies_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw policies table from its CSV file, accepting common boolean formats."""
    return _load(spark, data_dir, output_dir, [POLICIES]).read(POLICIES)


def ingest_capacities_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite both raw capacity tables from their CSV files, and return their union."""
    tables = {"venue": VENUE_CAPACITY, "partner": PARTNER_CAPACITY}
    snapshot = _load(spark, data_dir, output_dir, list(tables.values()))
    capacity_dfs = [
        snapshot.read(table).selectExpr(
            f"'{level}' AS level", "date", f"{level}_id AS owner_id", "capacity_adults"
        )
        for level, table in tables.items()
    ]
    return union_all(capacity_dfs)


def ingest_raw_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite all four raw tables in one commit, and return the line count reconciliation."""
    warehouse = Warehouse.at(spark, output_dir)
    parsed = parse_export(spark, data_dir)
    with warehouse.transaction() as transaction:
        load_export(transaction, parsed)
    return reconcile_line_counts(warehouse.snapshot(), parsed)


def ingest_all_or_nothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the input folder's raw tables, then overwrite them from its export only if every line is valid."""
    warehouse = Warehouse.at(spark, output_dir)
    parsed = parse_export(spark, data_dir)
    with warehouse.transaction() as initial_load:
        copy_tasks = [
            partial(initial_load.replace, table, read_table(spark, data_dir, table))
            for table in RAW_TABLES
        ]
        run_concurrently(spark, *copy_tasks)
    with warehouse.transaction() as transaction:
        replaced = load_export(transaction, parsed, strict=True)
    snapshot = warehouse.snapshot()
    dfs_by_table = {
        source.file.table: {
            "bad_lines": read_rejected_lines(snapshot, source),
            "row_count": snapshot.read(source.file.table),
        }
        for source in parsed
    }
    counts = count_table_rows(dfs_by_table, "table_name")
    return counts.select(
        "table_name", "bad_lines", F.lit(replaced).alias("replaced"), "row_count"
    )


def ingest_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine an export's invalid lines with their rejection reasons, without loading the raw tables."""
    with Warehouse.at(spark, output_dir).transaction() as transaction:
        replace_quarantine(transaction, parse_export(spark, data_dir))
    return transaction.read(REJECTED_LINES)


def _load(
    spark: SparkSession, export_dir: str, output_dir: str | None, tables: Sequence[str]
) -> Snapshot:
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.transaction() as transaction:
        load_export(transaction, parse_export(spark, export_dir, tables))
    return warehouse.snapshot()
