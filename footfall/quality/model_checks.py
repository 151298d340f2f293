"""Business rule checks on the staged capacities and the usage fact table. Each check returns its violating rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.fact import FACT_COLUMNS
from footfall.operators.counting import count_table_rows
from footfall.schemas import PER_VENUE

# SQL predicates that match invalid fact rows. Utilization above 1 is excess usage, not an error.
RANGE_CHECKS = {
    "no_negative_usage": "unique_checkins < 0 OR total_checkins < 0 OR peak_usage < 0",
    "no_revolving_concurrency_for_nonrevolve": "NOT is_revolving AND peak_usage > 0",
    "no_negative_excess_usage": "excess_usage < 0",
    "capacity_utilization_range": "capacity_utilization < 0",
}


def find_negative_capacities(staged_capacity: DataFrame) -> DataFrame:
    return staged_capacity.filter("capacity_adults < 0")


def find_out_of_range_rows(fact: DataFrame) -> DataFrame:
    """Return one row per fact row and failed range check, identified by `check_name`."""
    failed_checks = F.array(
        *[
            F.expr(f"IF({predicate}, '{name}', NULL)")
            for name, predicate in RANGE_CHECKS.items()
        ]
    )
    invalid_df = fact.filter(
        " OR ".join(f"({predicate})" for predicate in RANGE_CHECKS.values())
    )
    return invalid_df.select(
        F.explode(failed_checks).alias("check_name"), *FACT_COLUMNS
    ).filter("check_name IS NOT NULL")


def find_missing_policies(usage: DataFrame, policies: DataFrame) -> DataFrame:
    """Return venue days with revolving usage but no revolving policy for that local date.

    Policies apply by UTC date, so this also flags the evening before a policy gap or change.
    """
    venue_days = (
        usage.filter("is_revolving AND venue_id IS NOT NULL")
        .select("local_date", "venue_id")
        .distinct()
    )
    policy_keys = policies.filter("is_revolving").selectExpr(
        "policy_date_utc AS local_date", "venue_id"
    )
    return venue_days.join(policy_keys, ["local_date", "venue_id"], "left_anti")


def find_missing_capacities(usage: DataFrame, venue_capacity: DataFrame) -> DataFrame:
    """Return revolving per-venue usage with check-ins but no capacity row. A null capacity counts as a match."""
    per_venue_usage = usage.filter(
        f"is_revolving AND access_distribution = '{PER_VENUE}' AND total_checkins > 0"
    )
    capacity_keys = venue_capacity.selectExpr(
        "capacity_date_utc AS local_date", "venue_id"
    )
    return per_venue_usage.join(capacity_keys, ["local_date", "venue_id"], "left_anti")


def build_model_report(
    fact: DataFrame,
    policies: DataFrame,
    venue_capacity: DataFrame,
    partner_capacity: DataFrame,
) -> DataFrame:
    """Return the violation count for each check. `fact` is scanned three times, so it should be materialized."""
    violations = {
        "no_negative_venue_capacity": find_negative_capacities(venue_capacity),
        "no_negative_partner_capacity": find_negative_capacities(partner_capacity),
        "no_missing_policy_for_revolving_usage": find_missing_policies(fact, policies),
        "no_missing_capacity_for_revolve_allocated": find_missing_capacities(
            fact, venue_capacity
        ),
    }
    violation_counts = count_table_rows(
        {name: {"violations": df} for name, df in violations.items()}, "check_name"
    )
    range_counts = fact.selectExpr(
        *[
            f"COUNT_IF({predicate}) AS {name}"
            for name, predicate in RANGE_CHECKS.items()
        ]
    )
    report = violation_counts.unionByName(
        range_counts.unpivot([], list(RANGE_CHECKS), "check_name", "violations")
    )
    return report.withColumn("passed", F.col("violations") == 0)
