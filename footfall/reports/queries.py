"""Report entry points. Each runs against a directory of input tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models.capacity import with_effective_capacity
from footfall.models.inputs import InputTables
from footfall.models.scoping import match_events, policy_scopes, filter_usable_policies
from footfall.models.visits import pair_visits
from footfall.reports import (
    audience,
    breaches,
    capacity_planning,
    occupancy,
    partners,
    presence,
    sketches,
    utilization,
)
from footfall.runtime.scratch import materialize
from footfall.runtime.session import run_concurrently
from footfall.schemas import ACROSS_LOCATIONS
from footfall.sources.warehouse import Warehouse

VISITOR_SKETCHES = "partner_visitor_sketches"


def running_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy of each revolving venue and shared pool after every event."""
    return occupancy.compute_running_occupancy(
        _revolving_matches(InputTables(spark, data_dir))
    )


def hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly enter and leave counts, closing occupancy and peak occupancy for each revolving scope."""
    return occupancy.compute_hourly_occupancy(
        _revolving_matches(InputTables(spark, data_dir))
    )


def shared_peak_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily peak occupancy of each partner's shared pool by venue."""
    return occupancy.shared_peak_by_venue(
        _revolving_matches(InputTables(spark, data_dir), ACROSS_LOCATIONS)
    )


def usage_under_both_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily usage and excess under both access rules, whichever applied, to support contract negotiation."""
    inputs = InputTables(spark, data_dir)
    return occupancy.compare_access_rules(
        match_events(inputs.register, policy_scopes(inputs.policies)), inputs.capacities
    )


def over_capacity_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and peak occupancy of each capacity breach under revolving access."""
    return breaches.find_breach_episodes(
        _matches_with_capacity(InputTables(spark, data_dir), revolving=True)
    )


def visitors_beyond_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members admitted after non-revolving daily capacity was reached, as line items for excess billing."""
    return breaches.visitors_beyond_capacity(
        _matches_with_capacity(InputTables(spark, data_dir), revolving=False)
    )


def member_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enter event with its matching leave event, if any, and the visit duration."""
    return pair_visits(InputTables(spark, data_dir).register)


def peak_members_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each venue's daily peak, using closed visits to avoid errors from missing scans and day boundaries."""
    return presence.compute_daily_peaks(member_visits(spark, data_dir))


def overlapping_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members recorded in two venues at once, which suggests a shared pass or a missing leave event."""
    return presence.find_overlapping_visits(member_visits(spark, data_dir))


def usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact check-in and visitor counts by month, partner and venue, with subtotals and a grand total."""
    inputs = InputTables(spark, data_dir)
    return audience.build_usage_rollup(inputs.register, inputs.policies)


def checkin_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of check-ins by weekday and hour for each venue type."""
    inputs = InputTables(spark, data_dir)
    return audience.build_arrival_heatmap(inputs.register, inputs.policies)


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-, 7- and 28-day active members, plus first-time visitors, per partner and day."""
    inputs = InputTables(spark, data_dir)
    return audience.count_rolling_visitors(inputs.register, inputs.policies)


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly member retention by partner and first-visit cohort."""
    inputs = InputTables(spark, data_dir)
    return audience.build_retention_cohorts(inputs.register, inputs.policies)


def venue_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared visitors per venue pair to identify candidates for pooling capacity."""
    return audience.compute_audience_overlap(InputTables(spark, data_dir).register)


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily visitors for every scope, including revolving ones, which have no count in the fact table."""
    inputs = InputTables(spark, data_dir)
    return sketches.daily_visitors(inputs.register, inputs.policies)


def approx_visitor_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a visitor sketch per partner and day, and estimate longer periods from the stored sketches."""
    inputs = InputTables(spark, data_dir)
    daily_sketches = sketches.build_partner_day_sketches(
        inputs.register, inputs.policies
    )
    return sketches.estimate_visitors_by_period(
        Warehouse.at(spark, output_dir).publish(VISITOR_SKETCHES, daily_sketches)
    )


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visit duration percentiles per venue. Duration determines the turnover of revolving capacity."""
    return sketches.estimate_stay_quantiles(member_visits(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find venues and members with more than 0.1% of all check-ins in a single pass."""
    return sketches.find_heavy_hitters(InputTables(spark, data_dir).register)


def partner_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's monthly check-ins, utilization and excess, with month-over-month change and rank."""
    inputs = InputTables(spark, data_dir)
    scorecard, dim_partners = run_concurrently(
        spark,
        lambda: utilization.build_monthly_scorecard(inputs.fact),
        lambda: inputs.dim_partners,
    )
    key_columns = ["month", "partner_id", "is_revolving"]
    return scorecard.join(dim_partners, "partner_id", "left").select(
        *key_columns, "partner_dummy_name", *scorecard.drop(*key_columns).columns
    )


def top_utilized_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten venues by utilization for each month and access rule."""
    inputs = InputTables(spark, data_dir)
    top_venues, dim_venues = run_concurrently(
        spark,
        lambda: materialize(utilization.rank_venues_by_utilization(inputs.fact)),
        lambda: inputs.dim_venues,
    )
    ranking_columns = ("month", "is_revolving", "position", "partner_id", "venue_id")
    return top_venues.join(dim_venues, "venue_id").select(
        *ranking_columns, "venue_dummy_name", "days", "utilization", "excess_usage"
    )


def over_capacity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a venue or shared pool exceeded capacity."""
    return utilization.find_excess_streaks(InputTables(spark, data_dir).fact)


def utilization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scope's seven-day utilization and week-over-week change."""
    return utilization.compute_weekly_trend(InputTables(spark, data_dir).fact)


def capacity_carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return utilization and excess for days with missing capacity by forward-filling the last known value."""
    inputs = InputTables(spark, data_dir)
    return capacity_planning.forward_fill_capacities(inputs.fact, inputs.capacities)


def capacity_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capacity needed to cover 50%, 95% and 100% of days, alongside the current capacity."""
    return capacity_planning.compute_capacity_sizing(InputTables(spark, data_dir).fact)


def unused_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly unused capacity for each venue and shared pool, including days with no visits."""
    inputs = InputTables(spark, data_dir)
    return capacity_planning.compute_unused_capacity(
        inputs.fact, inputs.policies, inputs.capacities
    )


def capacity_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation of each partner's capacity across its venues that minimizes historical excess usage."""
    return capacity_planning.reallocate_capacity(InputTables(spark, data_dir).fact)


def policy_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return policy validity periods, showing rule changes, transfers between partners and gaps."""
    return partners.build_validity_periods(InputTables(spark, data_dir).policies)


def partner_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of partners linked by shared venues. Their usage overlaps and must not be summed."""
    return partners.find_partner_networks(InputTables(spark, data_dir).policies)


def _revolving_matches(
    inputs: InputTables, distribution: str | None = None
) -> DataFrame:
    return match_events(
        inputs.register, filter_usable_policies(inputs.policies, True, distribution)
    )


def _matches_with_capacity(inputs: InputTables, revolving: bool) -> DataFrame:
    policies_with_capacity = with_effective_capacity(
        filter_usable_policies(inputs.policies, revolving), inputs.capacities
    )
    return match_events(inputs.register, policies_with_capacity)
