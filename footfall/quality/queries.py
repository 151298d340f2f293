"""Data quality checks and diagnostics that run on a directory of input tables or a warehouse.

Use `footfall.quality.verdict.all_passed` to get the overall result of the source or model check report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.models.fact import FACT_KEY
from footfall.models.inputs import InputTables
from footfall.models.scoping import (
    filter_checkins,
    match_events,
    aggregate_by_policy,
    filter_usable_policies,
)
from footfall.operators.keyed import union_all
from footfall.quality import gates, model_checks, reconciliation, source_checks
from footfall.quality.verdict import MODEL_CHECK_REPORT, SOURCE_CHECK_REPORT
from footfall.runtime.scratch import materialize
from footfall.schemas import PER_VENUE, REGISTER
from footfall.sources.warehouse import Warehouse


def source_check_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the violation count for each check defined on the raw tables."""
    report = source_checks.build_source_report(InputTables(spark, data_dir).raw_tables)
    return Warehouse.at(spark, output_dir).publish(SOURCE_CHECK_REPORT, report)


def model_check_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the violation count for each business rule check on the capacity and fact tables."""
    inputs = InputTables(spark, data_dir)
    fact = materialize(inputs.fact)
    report = model_checks.build_model_report(
        fact, inputs.policies, inputs.venue_capacity, inputs.partner_capacity
    )
    return Warehouse.at(spark, output_dir).publish(MODEL_CHECK_REPORT, report)


def check_register_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that fail a source check, with the failing column and its value."""
    return source_checks.find_violating_rows(
        InputTables(spark, data_dir).raw(REGISTER), REGISTER, ["_id", "venue_id"]
    )


def check_conflicting_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a venue or partner has conflicting policy or capacity rows."""
    inputs = InputTables(spark, data_dir)
    return union_all(
        [
            source_checks.find_conflicting_keys(inputs.raw(table), table)
            for table in source_checks.DAILY_KEYS
        ]
    )


def check_negative_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return negative venue and partner capacities."""
    inputs = InputTables(spark, data_dir)
    violations_by_level = [
        model_checks.find_negative_capacities(staged_capacity).selectExpr(
            f"'{level}' AS level",
            "capacity_date_utc",
            f"{level}_id AS owner_id",
            "capacity_adults",
        )
        for level, staged_capacity in (
            ("venue", inputs.venue_capacity),
            ("partner", inputs.partner_capacity),
        )
    ]
    return union_all(violations_by_level)


def check_fact_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with out-of-range measures, one row per failed range check."""
    return model_checks.find_out_of_range_rows(InputTables(spark, data_dir).fact)


def check_missing_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue days with revolving usage but no revolving policy for that date."""
    inputs = InputTables(spark, data_dir)
    return model_checks.find_missing_policies(
        _revolving_venue_days(inputs.register, inputs.policies), inputs.policies
    )


def check_missing_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days on which a revolving venue has check-ins but no capacity row."""
    inputs = InputTables(spark, data_dir)
    venue_days = _revolving_venue_days(
        filter_checkins(inputs.register), inputs.policies
    )
    usage = venue_days.groupBy(*FACT_KEY).agg(F.sum("events").alias("total_checkins"))
    return model_checks.find_missing_capacities(usage, inputs.venue_capacity).select(
        "local_date", "partner_id", "venue_id", "total_checkins"
    )


def check_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which check-ins the fact table counts once, multiple times or not at all, and why."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.reconcile_checkins(inputs.register, inputs.policies)


def fact_late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily measures as of the midnight run with their restated values after late-arriving events."""
    inputs = InputTables(spark, data_dir)
    return reconciliation.compute_restatements(
        match_events(inputs.register, filter_usable_policies(inputs.policies))
    )


def enter_leave_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue days with unbalanced enter and leave events, which cause inflated or negative peaks."""
    return gates.find_unbalanced_days(InputTables(spark, data_dir).register)


def duplicate_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scans that duplicate the member's previous scan within a minute but have a different event ID."""
    return gates.find_double_scans(InputTables(spark, data_dir).register)


def event_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event time and recording time, per day and event type."""
    return gates.summarize_arrival_lag(InputTables(spark, data_dir).register)


def usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return venue days with an unusually high or low check-in count for that day of the week."""
    inputs = InputTables(spark, data_dir)
    return gates.find_anomalous_days(inputs.register, inputs.policies)


def _revolving_venue_days(events: DataFrame, policies: DataFrame) -> DataFrame:
    """Count events per revolving per-venue policy and local date. These checks do not need peak usage."""
    per_venue_policies = filter_usable_policies(
        policies, revolving=True, distribution=PER_VENUE
    )
    return aggregate_by_policy(events, per_venue_policies, F.count("*").alias("events"))
