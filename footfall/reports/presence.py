"""Member presence reports based on closed visits; see `footfall.models.visits`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import start_of_day, to_local
from footfall.models.traffic import VENUE_DAY_KEY
from footfall.operators.intervals import overlapping_pairs
from footfall.operators.ordered import OrderedGroups
from footfall.runtime.scratch import materialize_if_large

# Visits last at most a day, so they cross midnight at most once. Those that do emit another +1 at midnight.
_STEPS = """
    ARRAY(
        STRUCT(came AS at, 1 AS step, 0 AS carried),
        IF(came < midnight AND midnight < went, STRUCT(midnight AS at, 1 AS step, 1 AS carried), NULL),
        IF(midnight < went, STRUCT(went AS at, -1 AS step, 0 AS carried), NULL)
    )
"""


def compute_daily_peaks(visits: DataFrame) -> DataFrame:
    """Compute peak concurrent visits, the earliest peak time and the overnight carryover per venue and day."""
    intervals = materialize_if_large(
        visits.filter("entered_at < left_at").select(
            "venue_id",
            "enter_id",
            to_local("entered_at").alias("came"),
            to_local("left_at").alias("went"),
        )
    )
    deltas = (
        intervals.withColumn("midnight", start_of_day(F.col("went").cast("date")))
        .select("venue_id", "enter_id", F.inline(F.expr(_STEPS)))
        .filter("at IS NOT NULL")
        .withColumn("local_date", F.col("at").cast("date"))
    )
    daily_groups = OrderedGroups.of(deltas, VENUE_DAY_KEY, ["at", "step", "enter_id"])
    return daily_groups.summarize(
        F.col("step"), carried_in=F.col("carried")
    ).selectExpr(
        *VENUE_DAY_KEY,
        "highest AS peak_present",
        "highest_at.at AS peak_at_local",
        "carried_in"
    )


def find_overlapping_visits(visits: DataFrame) -> DataFrame:
    """Return each member's overlapping visit pairs. Same-venue visits never overlap, so the venues always differ."""
    intervals = visits.select(
        "user_id", "enter_id", "venue_id", "entered_at", "left_at"
    )
    return overlapping_pairs(
        intervals, ["user_id"], "entered_at", "left_at", "enter_id"
    ).selectExpr(
        "first.enter_id AS first_enter_id",
        "second.enter_id AS second_enter_id",
        "user_id",
        "first.venue_id AS first_venue_id",
        "second.venue_id AS second_venue_id",
        "second.entered_at AS overlap_start",
        "LEAST(first.left_at, second.left_at) AS overlap_end",
    )
