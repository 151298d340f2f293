"""Capacity lookup: allocated scopes use the venue's capacity, and shared scopes use the partner's.

Capacity dates are joined directly to local usage dates, with no time zone conversion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import is_in_dates
from footfall.functions.measures import scope_venue_id
from footfall.operators.keyed import prepare_for_skew_join

OWNER_KEY = ("level", "owner_id")
OWNER_DAY_KEY = (*OWNER_KEY, "local_date")


def normalize_capacities(staged: DataFrame, level: str) -> DataFrame:
    """Normalize staged capacities to (level, owner_id, local_date, capacity). `level` is 'venue' or 'partner'."""
    return staged.selectExpr(
        f"'{level}' AS level",
        f"{level}_id AS owner_id",
        "capacity_date_utc AS local_date",
        "CAST(capacity_adults AS BIGINT) AS capacity",
    )


def union_capacities(
    venue_capacity: DataFrame, partner_capacity: DataFrame
) -> DataFrame:
    """Union the two staged capacity tables so that allocated and shared scopes need only one join."""
    return normalize_capacities(venue_capacity, "venue").union(
        normalize_capacities(partner_capacity, "partner")
    )


def filter_capacities_by_date(capacities: DataFrame, dates: set[str]) -> DataFrame:
    return capacities.filter(is_in_dates("local_date", dates))


def effective_capacities(capacities: DataFrame) -> DataFrame:
    """Return the minimum non-negative capacity per owner and day."""
    return prepare_for_skew_join(
        capacities.filter("capacity >= 0")
        .groupBy(*OWNER_DAY_KEY)
        .agg(F.min("capacity").alias("capacity"))
    )


def with_owner(scopes: DataFrame) -> DataFrame:
    return scopes.selectExpr(
        "*",
        "IF(venue_id IS NULL, 'partner', 'venue') AS level",
        "COALESCE(venue_id, partner_id) AS owner_id",
    )


def with_capacity(
    scope_days: DataFrame, capacities: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `capacity` onto each scope day, producing one row per matching capacity.

    There are about as many capacities as scope days, so force a sort-merge join to prevent a broadcast,
    however small the capacity files are.
    """
    return (
        with_owner(scope_days)
        .join(capacities.hint("merge"), list(OWNER_DAY_KEY), how)
        .drop(*OWNER_KEY)
    )


def with_effective_capacity(policies: DataFrame, capacities: DataFrame) -> DataFrame:
    """Explode policies to one row per overlapping local date that has an effective limit, added as `capacity`.

    Events joined to these rows get their capacity from the policy join, which avoids a second join.
    """
    scope_days = policies.withColumns(
        {"_gate_venue_id": F.col("venue_id"), "venue_id": scope_venue_id()}
    ).withColumn(
        "local_date",
        F.explode(F.array("policy_date_utc", F.date_add("policy_date_utc", 1))),
    )
    joined = with_capacity(scope_days, effective_capacities(capacities), "inner")
    return joined.drop("venue_id").withColumnRenamed("_gate_venue_id", "venue_id")
