"""End-to-end batch jobs, each returning its published output.

Jobs write to `output_dir`, or to a temporary warehouse if it is omitted. Jobs that modify a stored
table first load it from the input tables; to modify an existing warehouse, call
`footfall.plans.refresh` or `footfall.plans.changes` directly.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas
from footfall.models.fact import FACT_COLUMNS
from footfall.models.inputs import InputTables
from footfall.operators.keyed import union_all
from footfall.plans import changes
from footfall.plans.build import publish_fact, publish_staging, rebuild_models
from footfall.plans.daily_batch import run_daily_batch
from footfall.plans.event_ids import EventIdIndex
from footfall.plans.refresh import (
    backfill_fact,
    apply_rule_corrections,
    diff_fact_snapshots,
    refresh_fact,
)
from footfall.runtime.session import run_concurrently
from footfall.sources.run_lock import exclusive_run
from footfall.sources.warehouse import Warehouse


def daily_batch_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full daily job on an export, and return the published fact table."""
    return run_daily_batch(spark, data_dir, Warehouse.at(spark, output_dir).root).read(
        schemas.FACT
    )


def daily_batch_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: stop the daily job after staging, resume it, and return each table's row count."""
    output_dir = Warehouse.at(spark, output_dir).root
    run_daily_batch(spark, data_dir, output_dir, stop_after="staging")
    snapshot = run_daily_batch(spark, data_dir, output_dir)
    return snapshot.row_counts(
        schemas.RAW_TABLES + schemas.STAGED_TABLES + schemas.ANALYTICS_TABLES
    )


def build_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild and publish all seven derived tables from the raw tables, and return their row counts."""
    warehouse = Warehouse.at(spark, output_dir)
    with exclusive_run(warehouse):
        rebuild_models(warehouse, InputTables(spark, data_dir).raw_tables)
    layer = F.when(
        F.col("table_name").isin(*schemas.STAGED_TABLES), "staging"
    ).otherwise("analytics")
    counts = warehouse.snapshot().row_counts(
        schemas.STAGED_TABLES + schemas.ANALYTICS_TABLES
    )
    return counts.select("table_name", layer.alias("schema_name"), "row_count")


def register_merge_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the register and merge the event feed into it. `inserted` flags the new events."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.transaction() as load_txn:
        EventIdIndex(load_txn, schemas.REGISTER).replace(
            inputs.raw(schemas.REGISTER).withColumn("inserted", F.lit(False))
        )
    feed = inputs.raw(schemas.REGISTER_FEED)
    with warehouse.transaction() as merge_txn:
        changes.insert_new_events(
            merge_txn, schemas.REGISTER, changes.deduplicate_events(feed)
        )
        changes.quarantine_events(merge_txn, feed)
    return warehouse.read(schemas.REGISTER)


def venue_capacity_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the venue capacities and upsert the corrections. `action` labels each row as kept, updated or inserted."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    table = schemas.STAGED_VENUE_CAPACITY
    with warehouse.transaction() as load_txn:
        load_txn.replace(
            table,
            inputs.venue_capacity.withColumn("action", F.lit("kept")),
            schemas.DAY_COLUMNS[table],
        )
    with warehouse.transaction() as upsert_txn:
        changes.upsert_daily_rows(
            upsert_txn, table, inputs.raw(schemas.CAPACITY_UPDATES)
        )
    return warehouse.read(table)


def dim_venues_stable_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the venue dimension, then add new venues from the feed and capacity updates, preserving existing names."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    with warehouse.transaction() as load_txn:
        load_txn.replace(
            schemas.DIM_VENUES, inputs.dim_venues.withColumn("is_new", F.lit(False))
        )
    feed = inputs.raw(schemas.REGISTER_FEED)
    updates = inputs.raw(schemas.CAPACITY_UPDATES)
    with warehouse.transaction() as merge_txn:
        changes.add_new_venues(
            merge_txn, feed.select("venue_id").union(updates.select("venue_id"))
        )
    return warehouse.read(schemas.DIM_VENUES).select(
        "venue_id", "venue_dummy_name", "is_new"
    )


def fact_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table, then incrementally refresh it from the event feed and the capacity corrections."""
    inputs = InputTables(spark, data_dir)
    warehouse = _with_initial_fact(Warehouse.at(spark, output_dir), inputs)
    refresh_fact(
        warehouse,
        inputs.raw(schemas.REGISTER_FEED),
        inputs.raw(schemas.CAPACITY_UPDATES),
    )
    return warehouse.read(schemas.FACT)


def fact_refresh_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and refresh the fact table, and return the rows the refresh removed or added, for correcting settlements."""
    inputs = InputTables(spark, data_dir)
    warehouse = _with_initial_fact(Warehouse.at(spark, output_dir), inputs)
    before = warehouse.snapshot()
    refresh_fact(
        warehouse,
        inputs.raw(schemas.REGISTER_FEED),
        inputs.raw(schemas.CAPACITY_UPDATES),
    )
    return diff_fact_snapshots(before, warehouse.snapshot())


def fact_backfill_range(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2024, 2, 1),
    last_date: date = date(2024, 2, 29),
) -> DataFrame:
    """Publish the fact table, then backfill a date range with the corrected capacities."""
    inputs = InputTables(spark, data_dir)
    warehouse = _with_initial_fact(Warehouse.at(spark, output_dir), inputs)
    backfill_fact(
        warehouse, first_date, last_date, inputs.raw(schemas.CAPACITY_UPDATES)
    )
    return warehouse.read(schemas.FACT)


def policy_correction_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table, then apply the policy and partner capacity corrections to the affected days."""
    inputs = InputTables(spark, data_dir)
    warehouse = _with_initial_fact(Warehouse.at(spark, output_dir), inputs)
    apply_rule_corrections(
        warehouse,
        inputs.raw(schemas.POLICY_UPDATES),
        inputs.raw(schemas.PARTNER_CAPACITY_UPDATES),
    )
    return warehouse.read(schemas.FACT)


def publish_named_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register all tables in the catalog, and return the fact table as read by another session.

    The table is captured after a build, a refresh and a reload.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.at(spark, output_dir)
    warehouse.publish_names()
    with warehouse.transaction() as load_txn:
        run_concurrently(
            spark,
            *[partial(load_txn.replace, *table) for table in inputs.raw_tables.items()],
        )
    feed = inputs.raw(schemas.REGISTER_FEED)
    updates = inputs.raw(schemas.CAPACITY_UPDATES)
    stages = {
        "built": lambda: rebuild_models(warehouse),
        "refreshed": lambda: refresh_fact(warehouse, feed, updates),
        "reloaded": lambda: run_daily_batch(spark, data_dir, warehouse.root),
    }
    reader_session = spark.newSession()
    results_warehouse = Warehouse.at(reader_session, None)
    for stage, run_stage in stages.items():
        run_stage()
        results_warehouse.publish(
            stage, reader_session.table(f"analytics.{schemas.FACT}")
        )
    snapshot = Warehouse(spark, results_warehouse.root).snapshot()
    return union_all(
        [
            snapshot.read(stage).select(F.lit(stage).alias("stage"), *FACT_COLUMNS)
            for stage in stages
        ]
    )


def _with_initial_fact(warehouse: Warehouse, inputs: InputTables) -> Warehouse:
    with warehouse.transaction() as transaction:
        publish_staging(transaction, inputs.raw_tables)
        publish_fact(transaction, named=False)
    return warehouse
