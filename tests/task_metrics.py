"""Collect Spark task metrics, such as row counts, from a temporary event log recorded while an action runs."""

import json
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class TaskRowCounts(NamedTuple):
    read: int
    shuffled_in: int
    written: int


def collect_task_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[TaskRowCounts]:
    """Return row counts for each task that ends during `action`, including tasks from other threads."""
    return [
        _parse_row_counts(event["Task Metrics"])
        for event in _capture_listener_events(spark, action)
        if "Task Metrics" in event
    ]


def measure_peak_task_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the peak execution memory (sorts, joins, aggregations) of any task during `action`, in bytes."""
    events = _capture_listener_events(spark, action)
    return max(
        event["Task Metrics"]["Peak Execution Memory"]
        for event in events
        if "Task Metrics" in event
    )


def collect_broadcast_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Return the row count of each table broadcast during `action`."""
    events = _capture_listener_events(spark, action)
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    accumulator_ids = {
        acc_id for plan in plans for acc_id in _find_broadcast_accumulator_ids(plan)
    }
    updates = [
        event["accumUpdates"]
        for event in events
        if event["Event"].endswith("DriverAccumUpdates")
    ]
    return [
        row_count
        for update in updates
        for acc_id, row_count in update
        if acc_id in accumulator_ids
    ]


def _find_broadcast_accumulator_ids(node: dict) -> Iterator[int]:
    if node["nodeName"] == "BroadcastExchange":
        yield from (
            metric["accumulatorId"]
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        )
    for child in node["children"]:
        yield from _find_broadcast_accumulator_ids(child)


def _capture_listener_events(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line)
            for line in (Path(log_dir) / "events").read_bytes().splitlines()
        ]


def _parse_row_counts(metrics: dict) -> TaskRowCounts:
    return TaskRowCounts(
        metrics["Input Metrics"]["Records Read"],
        metrics["Shuffle Read Metrics"]["Total Records Read"],
        metrics["Output Metrics"]["Records Written"],
    )
