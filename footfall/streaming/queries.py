"""Streaming entry points. By default, each processes the available input in `data_dir` and stops.

Rerunning with the same `output_dir` processes only new files. Without an `output_dir`, the query
starts from scratch in a temporary warehouse. Set `every` to a trigger interval such as '1 minute'
to keep it running. Each micro-batch uses the policies and capacities available at processing time,
so a day's policies must arrive before its events.
"""

from pyspark.sql import DataFrame, SparkSession

from footfall.models.inputs import InputTables
from footfall.models.staging import stage_register
from footfall.schemas import REGISTER, REGISTER_FEED
from footfall.sources.tables import stream_table
from footfall.sources.warehouse import Warehouse
from footfall.streaming import counters, day_close, register, restating


def stream_register_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stage the event feed, deduplicating redelivered events."""
    job = register.staged_register_job(stream_table(spark, data_dir, REGISTER_FEED))
    return job.run(Warehouse.at(spark, output_dir), every).drop("seq")


def stream_source_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the register's source check violations per arrival date."""
    job = counters.violations_by_arrival_job(stream_table(spark, data_dir, REGISTER))
    return job.run(Warehouse.at(spark, output_dir), every)


def stream_live_occupancy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain occupancy and free places for each revolving venue and shared pool."""
    job = counters.live_occupancy(
        _stream_staged_events(spark, data_dir), lambda: InputTables(spark, data_dir)
    )
    return job.run(Warehouse.at(spark, output_dir), every)


def stream_daily_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain exact daily visitor counts for each non-revolving venue and shared pool."""
    job = counters.daily_visitors(
        _stream_staged_events(spark, data_dir), lambda: InputTables(spark, data_dir)
    )
    return job.run(Warehouse.at(spark, output_dir), every)


def stream_checkin_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count enter and leave events per venue in one-hour windows that slide every 15 minutes."""
    job = counters.gate_traffic_job(_stream_staged_events(spark, data_dir))
    return job.run(Warehouse.at(spark, output_dir), every).drop("window_date")


def stream_fact_daily_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the usage fact, restating peaks and visitor counts when events arrive late."""
    job = restating.usage_fact_job(
        _stream_staged_events(spark, data_dir), lambda: InputTables(spark, data_dir)
    )
    return job.run(Warehouse.at(spark, output_dir), every)


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain one alert per day for each venue or shared pool that exceeded capacity, with the triggering event."""
    job = restating.capacity_alerts(
        _stream_staged_events(spark, data_dir), lambda: InputTables(spark, data_dir)
    )
    return job.run(Warehouse.at(spark, output_dir), every)


def stream_member_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain open and closed visits, recomputing enter/leave pairs when events arrive out of order."""
    job = restating.visits_job(_stream_staged_events(spark, data_dir))
    return job.run(Warehouse.at(spark, output_dir), every).drop("entry_date")


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Finalize each day's usage one hour after the day ends, and quarantine events that arrive later."""
    job = day_close.closed_usage_job(
        _stream_staged_events(spark, data_dir, whole_backlog=True),
        lambda: InputTables(spark, data_dir),
    )
    return job.run(Warehouse.at(spark, output_dir), every)


def _stream_staged_events(
    spark: SparkSession, data_dir: str, whole_backlog: bool = False
) -> DataFrame:
    return stage_register(stream_table(spark, data_dir, REGISTER, whole_backlog))
