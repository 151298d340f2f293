"""Scalability tests based on query plans and the distribution of rows across tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall import catalog, schemas
from footfall.ingest.parsing import ParsedFile
from footfall.models.inputs import InputTables
from footfall.models.scoping import join_policies
from footfall.operators import ordered
from footfall.operators.keyed import prepare_for_skew_join
from footfall.operators.ordered import OrderedGroups
from footfall.plans.changes import insert_new_events
from footfall.plans.event_ids import EventIdIndex
from footfall.runtime.scratch import materialize
from footfall.runtime.sizing import BROADCAST_BYTES_KEY, SLICE_ROWS_KEY
from footfall.sources.export import read_export
from footfall.sources.warehouse import Warehouse
from tests.support import (
    add_input_file,
    make_capacity_row,
    make_event,
    make_policy_row,
    write_tables,
)
from tests.task_metrics import collect_task_row_counts

READ_ONLY_QUERIES = [
    name
    for name in catalog.QUERIES
    if not catalog.accepts_parameter(name, "output_dir")
]

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_METHOD_BYTES = 8000

DAY = "2024-02-01"
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES_KEY: "0",
}


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def session_with(spark):
    def create_session(conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def skew_sensitive(session_with):
    """Return a session with auto-broadcast disabled and a 20 KB skewed partition threshold."""
    return session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )


def create_skewed_events(spark):
    """Create 90,000 events, a third of which share the same venue and time."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "MD5(STRING(id)) AS _id",
        "STRING(IF(id % 3 = 0, 0, id % 1000)) AS venue_id",
        "DATE '2024-02-01' AS event_date_utc",
        "IF(id % 3 = 0, 0, id) AS time",
    )


def create_policies_for_events(events_df):
    """Create one policy per venue and day: 1,000 rows of about 67 bytes each for the skewed events."""
    return events_df.selectExpr(
        "event_date_utc AS policy_date_utc", "venue_id", "MD5(venue_id) AS partner_id"
    ).distinct()


def get_max_method_size(generated_code):
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plans_use_equi_joins_avoid_python_udfs_and_fit_jit_limit(
    session_with, messy_dir, explain, name
):
    result_df = catalog.QUERIES[name](
        session_with({"spark.sql.adaptive.enabled": "false"}), messy_dir
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow", explain(result_df)
    )
    assert get_max_method_size(explain(result_df, "codegen")) < MAX_METHOD_BYTES


def test_csv_parsing_codegen_fits_jit_limit(session_with, messy_dir, explain):
    for file in read_export(
        session_with({"spark.sql.adaptive.enabled": "false"}), messy_dir
    ):
        assert (
            get_max_method_size(explain(ParsedFile(file).accepted_rows, "codegen"))
            < MAX_METHOD_BYTES
        )


def test_ordered_groups_handle_many_slices_within_jit_limit(session_with, explain):
    spark = session_with({"spark.sql.adaptive.enabled": "false", SLICE_ROWS_KEY: "1"})
    groups = OrderedGroups.of(
        materialize(create_skewed_events(spark)), ["venue_id"], ["time", "_id"]
    )
    numbered_df = groups.with_running_sum("number", F.lit(1))
    assert get_max_method_size(explain(numbered_df, "codegen")) < MAX_METHOD_BYTES
    assert numbered_df.select("venue_id", "number").distinct().count() == 90_000
    assert groups.with_next("next").where("next IS NULL").count() == 1000


def test_register_scan_uses_predicate_pushdown_and_column_pruning(
    spark, messy_dir, explain
):
    plan = explain(catalog.QUERIES["usage_nonrevolving_allocated"](spark, messy_dir))
    assert (
        "EqualTo(event_name,enter)" in plan
        and "Not(EqualTo(is_revolving,true))" in plan
    )
    assert (
        "ReadSchema: struct<user_id:string,venue_id:string,event_timestamp:timestamp_ntz,event_name:string>"
        in plan
    )


def test_skewed_group_is_distributed_across_tasks(skew_sensitive):
    skew_sensitive.conf.set(SLICE_ROWS_KEY, "500")
    groups = OrderedGroups.of(
        create_skewed_events(skew_sensitive), ["venue_id"], ["time", "_id"]
    )
    numbered_df = groups.with_running_sum("number", F.lit(1)).withColumn(
        "task", F.spark_partition_id()
    )
    tasks = (
        numbered_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("number").alias("last"))
        .collect()
    )
    assert max(task.last for task in tasks) > 30_000
    assert max(task.rows for task in tasks) < 9_000


def test_limited_slice_boundaries_are_assigned_to_skewed_group(
    skew_sensitive, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_CUTS", 20)
    skew_sensitive.conf.set(SLICE_ROWS_KEY, "50")
    df = skew_sensitive.range(90_000).selectExpr(
        "id", "IF(id % 30 = 0, 0, id) AS venue_id"
    )
    numbered_df = OrderedGroups.of(df, ["venue_id"], ["id"]).with_running_sum(
        "number", F.lit(1)
    )
    hot_key_rows = (
        numbered_df.withColumn("task", F.spark_partition_id())
        .where("venue_id = 0")
        .collect()
    )
    assert sorted((row.id, row.number) for row in hot_key_rows) == [
        (30 * n, n + 1) for n in range(3000)
    ]
    assert max(Counter(row.task for row in hot_key_rows).values()) < 1000


def test_policy_join_salts_skewed_venue_day_key(skew_sensitive):
    skew_sensitive.conf.set("spark.sql.adaptive.enabled", "false")
    skew_sensitive.conf.set(SLICE_ROWS_KEY, "500")
    skew_sensitive.conf.set(BROADCAST_BYTES_KEY, "0")
    events_df = create_skewed_events(skew_sensitive)
    tasks = (
        join_policies(events_df, create_policies_for_events(events_df))
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert sum(task["count"] for task in tasks) == 90_000
    assert max(task["count"] for task in tasks) < 9_000


@pytest.mark.parametrize(
    ("limit", "join"),
    [("100000", "BroadcastHashJoin Inner"), ("50000", "SortMergeJoin Inner")],
)
def test_policies_are_broadcast_only_within_size_limit(
    session_with, explain, limit, join
):
    events_df = create_skewed_events(
        session_with({SLICE_ROWS_KEY: "500", BROADCAST_BYTES_KEY: limit})
    )
    assert join in explain(
        join_policies(events_df, create_policies_for_events(events_df))
    )


def test_join_to_aggregate_uses_aqe_skew_join(skew_sensitive, explain):
    events_df = create_skewed_events(skew_sensitive)
    joined_df = events_df.join(
        prepare_for_skew_join(events_df.groupBy("venue_id").count()), "venue_id"
    )
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in explain(joined_df)


@pytest.fixture(scope="module")
def hot_pool_dir(tmp_path_factory):
    """Write 40,000 events for one day, half of them in a single shared pool, plus one late-arriving event."""
    venues = [f"v{i}" for i in range(400)]
    events = [
        make_event(str(n), "enter", f"{DAY} 10:{n % 60:02}", str(n), venues[n % 400])
        for n in range(40_000)
    ]
    tables = {
        schemas.REGISTER: [
            *events,
            make_event("late", "leave", f"{DAY} 11:00", recorded="2024-02-09 00:00"),
        ],
        schemas.POLICIES: [
            make_policy_row(DAY, True, venues[n], shares=schemas.DISTRIBUTIONS[n % 2])
            for n in range(400)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("hot pool"), tables)


@pytest.mark.parametrize(
    "name", ["shared_peak_by_venue", "fact_late_event_restatement", "fact_daily_usage"]
)
def test_queries_distribute_skewed_pool_across_tasks(session_with, hot_pool_dir, name):
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "24"}
    spark = session_with(conf | NO_BROADCAST_CONF | {SLICE_ROWS_KEY: "100"})
    tasks = collect_task_row_counts(
        spark, lambda: catalog.QUERIES[name](spark, hot_pool_dir).collect()
    )
    assert max(task.shuffled_in for task in tasks) < 6_000


def test_large_fact_build_joins_register_once(session_with, hot_pool_dir):
    spark = session_with({SLICE_ROWS_KEY: "100"})
    assert not any(
        "fct_venue_register" in file
        for file in InputTables(spark, hot_pool_dir).fact.inputFiles()
    )


def test_large_load_parses_csv_once(splitting_spark, messy_dir):
    parsed = ParsedFile(read_export(splitting_spark, messy_dir)[0])
    for result_df in (parsed.accepted_rows, parsed.rejected_lines, parsed.line_counts):
        assert not any("register_csv" in file for file in result_df.inputFiles())


@pytest.mark.parametrize(("new_ids", "most_read"), [(3, 10_000), (1000, 210_000)])
def test_merge_does_not_shuffle_existing_ids(
    session_with, tmp_path, new_ids, most_read
):
    spark = session_with(NO_BROADCAST_CONF)
    with Warehouse(spark, str(tmp_path)).transaction() as transaction:
        EventIdIndex(transaction, "events").replace(
            spark.range(200_000).selectExpr("MD5(STRING(id)) AS _id")
        )
        feed_df = spark.range(199_999, 200_000 + new_ids).selectExpr(
            "MD5(STRING(id)) AS _id"
        )
        tasks = collect_task_row_counts(
            spark, lambda: insert_new_events(transaction, "events", feed_df)
        )
    assert transaction.read("events").count() == 200_000 + new_ids
    assert (
        sum(task.shuffled_in for task in tasks) < 10_000
        and sum(task.read for task in tasks) < most_read
    )


@pytest.mark.parametrize(
    "name", [name for name in catalog.QUERIES if name.startswith("stream_")]
)
def test_small_batch_io_is_stable_as_venue_count_grows(spark, tmp_path, name):
    def process_batch(input_dir, events):
        add_input_file(input_dir, schemas.REGISTER, events)
        add_input_file(input_dir, schemas.REGISTER_FEED, [(1, *row) for row in events])
        return collect_task_row_counts(
            spark,
            lambda: catalog.QUERIES[name](spark, input_dir, f"{input_dir}/warehouse"),
        )

    def measure_batch_io(venue_count):
        venues = [f"v{i}" for i in range(venue_count)]
        reference_tables = {
            schemas.POLICIES: [
                make_policy_row(DAY, revolving, venue)
                for venue in venues
                for revolving in (True, False)
            ],
            schemas.VENUE_CAPACITY: [
                make_capacity_row(DAY, 1, venue) for venue in venues
            ],
        }
        input_dir = write_tables(tmp_path / str(venue_count), reference_tables)
        process_batch(
            input_dir,
            [
                make_event(venue + user, "enter", f"{DAY} 10:00", user, venue)
                for venue in venues
                for user in "abc"
            ],
        )
        tasks = process_batch(
            input_dir, [make_event("one more", "enter", f"{DAY} 10:05", "a")]
        )
        return sum(task.read for task in tasks), sum(task.written for task in tasks)

    (baseline_read, baseline_written), (scaled_read, scaled_written) = measure_batch_io(
        1000
    ), measure_batch_io(10_000)
    assert scaled_written == baseline_written and scaled_read < 2 * baseline_read
