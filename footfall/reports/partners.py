"""Reports on partner-venue relationships, built from the staged policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.components import connected_components
from footfall.operators.keyed import prepare_for_skew_join
from footfall.operators.series import aggregate_consecutive_days
from footfall.runtime.scratch import materialize

_POLICY_VERSION_COLUMNS = (
    "partner_id",
    "venue_id",
    "access_distribution",
    "venue_type",
    "is_revolving",
)


def build_validity_periods(policies: DataFrame) -> DataFrame:
    """Collapse consecutive, unchanged daily policy rows into validity periods (SCD Type 2)."""
    valid_policies = policies.dropna(
        subset=["policy_date_utc", "partner_id", "venue_id"]
    )
    latest_date = valid_policies.agg(F.max("policy_date_utc")).scalar()
    return (
        aggregate_consecutive_days(
            valid_policies, _POLICY_VERSION_COLUMNS, "policy_date_utc"
        )
        .withColumnsRenamed({"first_date": "valid_from", "last_date": "valid_to"})
        .withColumn("is_current", F.col("valid_to") == latest_date)
    )


def find_partner_networks(policies: DataFrame) -> DataFrame:
    """Assign each partner to a network: a connected component of partners linked by shared venues.

    Instead of linking a venue's partners pairwise, each is linked to the venue's anchor (its lowest
    `partner_id`). Venues are attributed to their anchor, so each is counted once in its network.
    """
    partner_venues = policies.select("partner_id", "venue_id").dropna().distinct()
    anchors = partner_venues.groupBy("venue_id").agg(
        F.min("partner_id").alias("anchor")
    )
    edges = materialize(
        partner_venues.join(prepare_for_skew_join(anchors), "venue_id")
        .groupBy("partner_id", "anchor")
        .agg(F.count("*").alias("venues"))
    )
    components = connected_components(
        edges.selectExpr("partner_id AS a", "anchor AS b")
    )
    partner_components = materialize(
        edges.groupBy("partner_id")
        .agg(F.sum(F.expr("IF(partner_id = anchor, venues, 0)")).alias("anchored"))
        .join(components.withColumnRenamed("node", "partner_id"), "partner_id", "left")
        .withColumn("component", F.coalesce("component", "partner_id"))
    )
    network_totals = partner_components.groupBy("component").agg(
        F.min("partner_id").alias("network_id"),
        F.count("*").alias("network_partners"),
        F.sum("anchored").alias("network_venues"),
    )
    return partner_components.join(
        prepare_for_skew_join(network_totals), "component"
    ).drop("component", "anchored")
