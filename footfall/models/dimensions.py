"""Partner and venue dimensions, which map ids to the short display names used in reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import UTC_OFFSET_HOURS, start_of_day, to_local
from footfall.operators.numbering import number_rows
from footfall.runtime.scratch import materialize_if_large


def build_partner_dimension(policies: DataFrame) -> DataFrame:
    """Build one row per partner that has a policy, named 'Partner 1' onwards in id order."""
    return _with_dummy_names(policies.select("partner_id").distinct(), "partner")


def venue_dimension(
    register: DataFrame, policies: DataFrame, venue_capacity: DataFrame
) -> DataFrame:
    """Build one row per venue in any input table, named 'Venue 1' onwards in id order, with its last policy date."""
    venue_refs = policies.select("venue_id", "policy_date_utc").unionByName(
        register.select("venue_id").union(venue_capacity.select("venue_id")),
        allowMissingColumns=True,
    )
    last_policy_date = F.expr(
        "MAX(policy_date_utc) FILTER (WHERE venue_id IS NOT NULL)"
    )
    venues = venue_refs.groupBy("venue_id").agg(
        last_policy_date.alias("last_policy_date_utc")
    )
    return _select_venue_attributes(_with_dummy_names(venues, "venue"))


def build_new_venue_rows(dim_venues: DataFrame, source_df: DataFrame) -> DataFrame:
    """Build rows for the venues in `source_df` that are missing from the dimension.

    A full rebuild renames every venue that sorts after a new id. These rows continue the
    numbering instead, so that names in published reports stay valid.
    """
    new_rows = _build_new_dimension_rows(dim_venues, source_df, "venue")
    return _select_venue_attributes(
        new_rows.withColumn("last_policy_date_utc", F.lit(None).cast("date"))
    )


def build_new_partner_rows(dim_partners: DataFrame, source_df: DataFrame) -> DataFrame:
    """Build rows for partners in `source_df` missing from the dimension, numbered as in `build_new_venue_rows`."""
    return _build_new_dimension_rows(dim_partners, source_df, "partner")


def with_last_policy_dates(dim_venues: DataFrame, policies: DataFrame) -> DataFrame:
    """Recompute each venue's last policy date from `policies`, preserving its name."""
    latest = policies.groupBy("venue_id").agg(
        F.max("policy_date_utc").alias("last_policy_date_utc")
    )
    return _select_venue_attributes(
        dim_venues.select("venue_id", "venue_dummy_name").join(
            latest, "venue_id", "left"
        )
    )


def _build_new_dimension_rows(
    dimension: DataFrame, source_df: DataFrame, entity: str
) -> DataFrame:
    new_ids = (
        source_df.select(f"{entity}_id")
        .dropna()
        .distinct()
        .join(dimension, f"{entity}_id", "left_anti")
    )
    return _with_dummy_names(
        materialize_if_large(new_ids), entity, first_number=dimension.count() + 1
    )


def _select_venue_attributes(venues: DataFrame) -> DataFrame:
    return venues.select(
        "venue_id",
        "venue_dummy_name",
        F.lit(UTC_OFFSET_HOURS).alias("timezone_offset_hours"),
        "last_policy_date_utc",
        to_local(start_of_day("last_policy_date_utc")).alias("last_policy_date_local"),
    )


def _with_dummy_names(df: DataFrame, entity: str, first_number: int = 1) -> DataFrame:
    numbered = number_rows(df, F.asc_nulls_last(f"{entity}_id"), "number", first_number)
    name = F.concat(F.lit(f"{entity.title()} "), F.col("number").cast("string"))
    return numbered.withColumn(f"{entity}_dummy_name", name).drop("number")
