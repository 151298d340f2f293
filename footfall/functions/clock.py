"""Time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone.

Spark's `timestamp_diff`, `date_trunc` and `unix_micros` first convert to the session time zone,
where daylight saving would shift event times. The expressions here avoid that conversion.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_OFFSET_HOURS = 4


def to_local(
    utc: Column | str, offset_hours: Column | int = UTC_OFFSET_HOURS
) -> Column:
    return _to_column(utc) + F.make_dt_interval(hours=F.lit(offset_hours))


def start_of_day(day: Column | str) -> Column:
    return _to_column(day).cast("timestamp_ntz")


def exact_seconds(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def whole_seconds(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` in seconds, rounded down."""
    return F.floor(exact_seconds(start, end)).cast("long")


def daily_run_time(local_date: Column | str) -> Column:
    """Return the UTC timestamp of the first midnight run that covers the full local day."""
    return start_of_day(F.date_add(local_date, 1))


def is_in_dates(column: str, days: Iterable[str], offset_days: int = 0) -> Column:
    """Build a predicate matching the ISO `days`, each shifted by `offset_days`. Supports Parquet predicate pushdown.

    Spark pushes dates down to Parquet in a calendar that omits ten days of October 1582. For dates in that
    year, the pushed filter includes all of October and the exact match uses epoch days.
    """
    date_exprs = {
        day: f"DATE_ADD(TRY_CAST('{day}' AS DATE), {offset_days})"
        for day in sorted(days)
    }
    if not date_exprs:
        return F.lit(False)
    in_predicate = f"{column} IN ({', '.join(date_exprs.values())})"
    if not any(day.startswith("1582-") for day in date_exprs):
        return F.expr(in_predicate)
    epoch_days = ", ".join(
        f"UNIX_DATE({date_expr})" for date_expr in date_exprs.values()
    )
    cutover_predicate = f"{column} BETWEEN DATE '1582-10-01' AND DATE '1582-10-31'"
    return F.expr(
        f"({in_predicate} OR {cutover_predicate}) AND UNIX_DATE({column}) IN ({epoch_days})"
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
