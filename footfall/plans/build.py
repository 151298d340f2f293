"""Full rebuild of the derived tables, layer by layer. Each layer reads the previous layer's published output."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from footfall import schemas
from footfall.models.capacity import union_capacities
from footfall.models.dimensions import build_partner_dimension, venue_dimension
from footfall.models.fact import build_fact, with_report_names
from footfall.models.staging import STAGING
from footfall.plans.event_ids import EventIdIndex
from footfall.quality.model_checks import build_model_report
from footfall.quality.source_checks import build_source_report
from footfall.quality.verdict import MODEL_CHECK_REPORT, SOURCE_CHECK_REPORT
from footfall.runtime.session import run_concurrently
from footfall.sources.warehouse import Snapshot, Transaction, Warehouse


def rebuild_models(
    warehouse: Warehouse, raw_tables: dict[str, DataFrame] | None = None
) -> None:
    """Publish the staging tables, then the dimensions, then the fact table. A failure stops the downstream layers.

    `raw_tables` defaults to the raw tables in the warehouse.
    """
    for publish_layer in (
        partial(publish_staging, raw_tables=raw_tables),
        publish_dimensions,
        publish_fact,
    ):
        with warehouse.transaction() as transaction:
            publish_layer(transaction)


def publish_staging(
    transaction: Transaction, raw_tables: dict[str, DataFrame] | None = None
) -> None:
    """Overwrite the four staging tables from `raw_tables`, which defaults to the raw tables in the warehouse."""
    raw_tables = raw_tables or _read_tables(transaction, schemas.RAW_TABLES)
    staged_tables = {
        table: stage(raw_tables[source]) for table, (source, stage) in STAGING.items()
    }
    register_write = partial(
        EventIdIndex(transaction, schemas.STAGED_REGISTER).replace,
        staged_tables.pop(schemas.STAGED_REGISTER),
    )
    other_writes = [
        partial(transaction.replace, table, df, schemas.DAY_COLUMNS[table])
        for table, df in staged_tables.items()
    ]
    run_concurrently(transaction.spark, register_write, *other_writes)


def publish_dimensions(transaction: Transaction) -> None:
    register, policies, venue_capacity, _ = _read_tables(
        transaction, schemas.STAGED_TABLES
    ).values()
    run_concurrently(
        transaction.spark,
        lambda: transaction.replace(
            schemas.DIM_PARTNERS, build_partner_dimension(policies)
        ),
        lambda: transaction.replace(
            schemas.DIM_VENUES, venue_dimension(register, policies, venue_capacity)
        ),
    )


def publish_fact(transaction: Transaction, named: bool = True) -> None:
    """Overwrite the fact table. If `named` is false, report names are omitted and no dimensions are required."""
    register, policies, venue_capacity, partner_capacity = _read_tables(
        transaction, schemas.STAGED_TABLES
    ).values()
    fact = build_fact(
        register, policies, union_capacities(venue_capacity, partner_capacity)
    )
    output_df = with_published_names(transaction, fact) if named else fact
    transaction.replace(schemas.FACT, output_df, schemas.DAY_COLUMNS[schemas.FACT])


def publish_check_reports(transaction: Transaction) -> None:
    """Overwrite the source check and business check reports. No other table is modified."""
    checked_tables = (
        schemas.FACT,
        schemas.STAGED_POLICIES,
        schemas.STAGED_VENUE_CAPACITY,
        schemas.STAGED_PARTNER_CAPACITY,
    )
    run_concurrently(
        transaction.spark,
        lambda: transaction.replace(
            SOURCE_CHECK_REPORT,
            build_source_report(_read_tables(transaction, schemas.RAW_TABLES)),
        ),
        lambda: transaction.replace(
            MODEL_CHECK_REPORT,
            build_model_report(*_read_tables(transaction, checked_tables).values()),
        ),
    )


def with_published_names(snapshot: Snapshot, fact: DataFrame) -> DataFrame:
    return with_report_names(
        fact, snapshot.read(schemas.DIM_PARTNERS), snapshot.read(schemas.DIM_VENUES)
    )


def _read_tables(snapshot: Snapshot, tables: Iterable[str]) -> dict[str, DataFrame]:
    return {table: snapshot.read(table) for table in tables}
