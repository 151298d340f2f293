"""Queries that each build one derived table from a directory of input tables.

Queries that publish a table accept an `output_dir` and default to a temporary warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.functions.measures import occupancy_delta, scope_venue_id
from footfall.models import fact
from footfall.models.capacity import normalize_capacities
from footfall.models.dimensions import build_partner_dimension, venue_dimension
from footfall.models.inputs import InputTables
from footfall.models.scoping import (
    SCOPE_DAY_KEY,
    join_policies,
    match_events,
    match_events_in_venue_time,
    filter_usable_policies,
)
from footfall.runtime.scratch import materialize
from footfall.runtime.session import run_concurrently
from footfall.sources.warehouse import Warehouse


def stg_fct_venue_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the gate events with their local timestamp and their UTC and local dates."""
    return _publish_staged(spark, data_dir, output_dir, schemas.STAGED_REGISTER)


def stg_fct_venue_daily_policies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated daily policies."""
    return _publish_staged(spark, data_dir, output_dir, schemas.STAGED_POLICIES)


def stg_fct_venue_daily_capacity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated daily venue capacities."""
    return _publish_staged(spark, data_dir, output_dir, schemas.STAGED_VENUE_CAPACITY)


def stg_fct_partner_daily_capacity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated daily partner capacities."""
    return _publish_staged(spark, data_dir, output_dir, schemas.STAGED_PARTNER_CAPACITY)


def dim_partners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the partner dimension with numbered report names."""
    return _publish(
        spark,
        output_dir,
        schemas.DIM_PARTNERS,
        build_partner_dimension(InputTables(spark, data_dir).policies),
    )


def dim_venues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the venue dimension with numbered report names and latest policy dates."""
    inputs = InputTables(spark, data_dir)
    venues = venue_dimension(inputs.register, inputs.policies, inputs.venue_capacity)
    return _publish(spark, output_dir, schemas.DIM_VENUES, venues)


def fact_daily_usage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish usage against capacity for each venue and shared pool, by local date."""
    inputs = InputTables(spark, data_dir)
    usage, partners, venues = run_concurrently(
        spark,
        lambda: materialize(
            fact.build_fact(inputs.register, inputs.policies, inputs.capacities)
        ),
        lambda: inputs.dim_partners,
        lambda: inputs.dim_venues,
    )
    return _publish(
        spark, output_dir, schemas.FACT, fact.with_report_names(usage, partners, venues)
    )


def fact_by_venue_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the usage fact table with local dates in each venue's time zone."""
    inputs = InputTables(spark, data_dir)
    timezones = inputs.raw(schemas.VENUE_TIMEZONES)
    matches = match_events_in_venue_time(
        inputs.register, filter_usable_policies(inputs.policies), timezones
    )
    return fact.with_capacity_measures(fact.measure_usage(matches), inputs.capacities)


def scoped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and applicable policy, with its scope and occupancy delta."""
    inputs = InputTables(spark, data_dir)
    return join_policies(
        inputs.register, filter_usable_policies(inputs.policies)
    ).select(
        "_id",
        "user_id",
        "venue_id",
        "event_timestamp_local",
        "local_date",
        "partner_id",
        scope_venue_id().alias("scope_venue_id"),
        "venue_type",
        "is_revolving",
        "access_distribution",
        occupancy_delta().alias("delta"),
    )


def usage_revolving_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each revolving venue's daily peak occupancy with its capacity."""
    return _usage_for_access_rule(
        InputTables(spark, data_dir), revolving=True, distribution=schemas.PER_VENUE
    )


def usage_revolving_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily peak occupancy across each partner's pooled revolving venues with the partner's capacity."""
    return _usage_for_access_rule(
        InputTables(spark, data_dir),
        revolving=True,
        distribution=schemas.ACROSS_LOCATIONS,
    )


def usage_nonrevolving_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each non-revolving venue's daily distinct visitors with its capacity."""
    return _usage_for_access_rule(
        InputTables(spark, data_dir), revolving=False, distribution=schemas.PER_VENUE
    )


def usage_nonrevolving_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily distinct visitors across each partner's pooled non-revolving venues with the partner's capacity."""
    return _usage_for_access_rule(
        InputTables(spark, data_dir),
        revolving=False,
        distribution=schemas.ACROSS_LOCATIONS,
    )


def _usage_for_access_rule(
    inputs: InputTables, revolving: bool, distribution: str
) -> DataFrame:
    """Build the fact rows for one access rule, selecting only the columns that apply to it."""
    matches = match_events(
        inputs.register,
        filter_usable_policies(inputs.policies, revolving, distribution),
    )
    if revolving:
        usage_df = fact.peak_occupancy(matches)
        measure_columns = ("total_checkins", "peak_usage")
    else:
        usage_df = fact.distinct_visitors(matches)
        measure_columns = ("unique_checkins", "total_checkins")
    if distribution == schemas.PER_VENUE:
        capacities = normalize_capacities(inputs.venue_capacity, "venue")
        keys = SCOPE_DAY_KEY
    else:
        capacities = normalize_capacities(inputs.partner_capacity, "partner")
        keys = ("local_date", "partner_id")
    return fact.with_capacity_measures(usage_df, capacities).select(
        *keys, *measure_columns, *fact.CAPACITY_MEASURES
    )


def _publish_staged(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    return _publish(spark, output_dir, table, InputTables(spark, data_dir).stage(table))


def _publish(
    spark: SparkSession, output_dir: str | None, table: str, rows: DataFrame
) -> DataFrame:
    return Warehouse.at(spark, output_dir).publish(
        table, rows, schemas.DAY_COLUMNS.get(table)
    )
