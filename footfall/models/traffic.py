"""Gate traffic counts, independent of policies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.models.scoping import filter_checkins

VENUE_DAY_KEY = ("local_date", "venue_id")


def daily_checkins(register: DataFrame) -> DataFrame:
    """Count check-ins by local date and venue. Days without check-ins are omitted; null keys are retained."""
    checkins = filter_checkins(register).withColumnRenamed(
        "event_date_local", "local_date"
    )
    return checkins.groupBy(*VENUE_DAY_KEY).agg(F.count("*").alias("checkins"))
