"""Compare the generic operators with plain Python implementations, with and without group slicing."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, zip_longest

import pytest
from pyspark.sql import functions as F

from footfall.operators import ordered
from footfall.operators.as_of import join_as_of
from footfall.operators.components import connected_components
from footfall.operators.intersections import intersection_sizes
from footfall.operators.intervals import overlapping_pairs
from footfall.operators.keyed import changed_rows, first_per_key, last_per_key
from footfall.operators.numbering import number_rows
from footfall.operators.ordered import OrderedGroups
from footfall.operators.ranking import exact_percentiles, with_rank
from tests.support import create_dataframe, sort_rows, collect_sorted_rows


@pytest.fixture
def rng():
    return random.Random(0)


@pytest.fixture
def timelines(rng):
    """Generate sorted (time, id, step) rows per key, with two hot keys (one null) and tied or null times."""
    rows_by_key = defaultdict(list)
    for row_id in range(600):
        key = rng.choice(["hot", None, f"cold {rng.randrange(60)}"])
        rows_by_key[key].append(
            (rng.choice([None, 0, 0, 0, *range(5)]), row_id, rng.choice([1, -1, 0]))
        )
    return {key: sort_rows(rows) for key, rows in rows_by_key.items()}


def create_ordered_groups(spark, timelines):
    rows = [
        (key, *row) for key, timeline in timelines.items() for row in reversed(timeline)
    ]
    return OrderedGroups.of(
        create_dataframe(spark, rows, "key string, time int, id int, step int"),
        ["key"],
        ["time", "id"],
    )


def compute_running_totals(timeline):
    return list(accumulate(step for _, _, step in timeline))


def compute_running_totals_by_id(timelines):
    return {
        row[1]: total
        for timeline in timelines.values()
        for row, total in zip(timeline, compute_running_totals(timeline))
    }


def test_only_large_inputs_are_sliced(spark, splitting_spark, timelines):
    assert not create_ordered_groups(spark, timelines).has_hot_groups
    assert create_ordered_groups(splitting_spark, timelines).has_hot_groups


def test_running_sum(either_spark, timelines):
    result_df = create_ordered_groups(either_spark, timelines).with_running_sum(
        "level", F.col("step")
    )
    assert result_df.columns == ["key", "time", "id", "step", "level"]
    assert dict(
        collect_sorted_rows(result_df.select("id", "level"))
    ) == compute_running_totals_by_id(timelines)


def test_limiting_slice_boundaries_preserves_all_rows(
    splitting_spark, timelines, monkeypatch
):
    monkeypatch.setattr(ordered, "MAX_CUTS", 20)
    result_df = create_ordered_groups(splitting_spark, timelines).with_running_sum(
        "level", F.col("step")
    )
    assert dict(
        collect_sorted_rows(result_df.select("id", "level"))
    ) == compute_running_totals_by_id(timelines)


def test_next_row(either_spark, timelines):
    id_groups = [[row[1] for row in timeline] for timeline in timelines.values()]
    expected = [pair for ids in id_groups for pair in zip_longest(ids, ids[1:])]
    assert collect_sorted_rows(
        create_ordered_groups(either_spark, timelines)
        .with_next("next")
        .select("id", "next.id")
    ) == sort_rows(expected)


def test_running_sum_summary(either_spark, timelines):
    expected = []
    for key, timeline in timelines.items():
        totals = compute_running_totals(timeline)
        expected.append(
            (
                key,
                totals[-1],
                max(totals),
                min(totals),
                timeline[totals.index(max(totals))][1],
                len(totals),
            )
        )
    summary_df = create_ordered_groups(either_spark, timelines).summarize(
        F.col("step"), rows=F.lit(1)
    )
    assert collect_sorted_rows(
        summary_df.select("key", "net", "highest", "lowest", "highest_at.id", "rows")
    ) == sort_rows(expected)


def test_rows_are_numbered_without_gaps_across_partitions(spark, rng):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [*rng.sample(range(10_000), 500), None]
    numbered_df = number_rows(
        create_dataframe(session, zip(values), "value int"),
        F.asc_nulls_last("value"),
        "number",
        first=7,
    )
    assert collect_sorted_rows(numbered_df.select("number", "value")) == list(
        enumerate([*sorted(values[:-1]), None], start=7)
    )


def test_first_and_last_per_key_return_entire_rows(spark):
    df = create_dataframe(
        spark,
        [("a", 2, "x"), ("a", 1, None), (None, 5, None), (None, 3, "y")],
        "key string, n int, v string",
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["n"])) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], ["n"])) == [
        (None, 5, None),
        ("a", 2, "x"),
    ]


def test_changed_rows_treat_nulls_as_equal(spark):
    before_df, after_df = (
        create_dataframe(spark, [(1, None), (2, value)], "key int, value int")
        for value in (5, None)
    )
    assert collect_sorted_rows(changed_rows(before_df, after_df)) == [
        ("added", 2, None),
        ("removed", 2, 5),
    ]


def test_as_of_join(either_spark, rng):
    versions = {
        (key, rng.randrange(10, 50)): rng.randrange(9)
        for key in ("a", "b", None)
        for _ in range(8)
    }
    rows = [
        (row_id, rng.choice(["a", "a", "b", "c", None]), rng.choice([None, *range(50)]))
        for row_id in range(300)
    ]
    expected = {}
    for row_id, key, time in rows:
        candidate_times = [
            valid_from
            for version_key, valid_from in versions
            if key and version_key == key and time is not None and valid_from <= time
        ]
        expected[row_id] = (
            versions[key, max(candidate_times)] if candidate_times else None
        )
    joined_df = join_as_of(
        create_dataframe(either_spark, rows, "id int, key string, time int"),
        create_dataframe(
            either_spark,
            [(*key, value) for key, value in versions.items()],
            "key string, time int, value int",
        ),
        ["key"],
        "time",
        "version",
    )
    assert (
        dict(collect_sorted_rows(joined_df.select("id", "version.value"))) == expected
    )


def test_ranks_leave_gaps_after_ties(either_spark, rng):
    rows = [(rng.choice(["a", None]), rng.randrange(-50, 50)) for _ in range(300)]
    expected = [
        (key, value, 1 + sum(k == key and v > value for k, v in rows))
        for key, value in rows
    ]
    ranked_df = with_rank(
        create_dataframe(either_spark, rows, "key string, value int"),
        ["key"],
        "value",
        "rank",
    )
    assert collect_sorted_rows(ranked_df) == sort_rows(expected)


def test_exact_percentiles(either_spark, rng):
    values_by_key = {
        key: sorted(rng.choices(range(-40, 40), k=size))
        for key, size in (("a", 1), ("b", 20), (None, 501))
    }
    counts = [
        (key, *entry)
        for key, group in values_by_key.items()
        for entry in Counter(group).items()
    ]
    percentiles = {"p50": 50, "p95": 95, "p100": 100}
    expected = [
        (
            key,
            *(
                group[math.ceil(percentile * len(group) / 100) - 1]
                for percentile in percentiles.values()
            ),
            len(group),
        )
        for key, group in values_by_key.items()
    ]
    histogram_df = create_dataframe(
        either_spark, counts, "key string, value int, n long"
    )
    assert collect_sorted_rows(
        exact_percentiles(histogram_df, ["key"], "value", "n", percentiles)
    ) == sort_rows(expected)


def test_overlapping_pairs(either_spark, rng):
    starts = [rng.randrange(1500) for _ in range(1500)]
    intervals = [
        (0, -1, 1500),
        *(
            (start, row_id, start + rng.randrange(4))
            for row_id, start in enumerate(starts)
        ),
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(sorted(intervals), 2)
        if b[0] < min(a[2], b[2])
    ]
    rows = [("key", *interval) for interval in intervals] + [("other key", 0, -2, 1500)]
    intervals_df = create_dataframe(
        either_spark, rows, "key string, start int, id int, end int"
    )
    pairs_df = overlapping_pairs(intervals_df, ["key"], "start", "end", "id")
    assert collect_sorted_rows(pairs_df.select("first.id", "second.id")) == sorted(
        expected
    )


def test_intersection_sizes(either_spark, rng):
    sets = {
        name: {0, *rng.sample(range(1, 80), rng.randrange(12))} for name in range(25)
    } | {25: {99}}
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if sets[a] & sets[b]
    ]
    memberships_df = create_dataframe(
        either_spark,
        [(name, e) for name in sets for e in sets[name]],
        "name int, element int",
    )
    assert (
        collect_sorted_rows(
            intersection_sizes(memberships_df, "name", "element", block_size=4)
        )
        == expected
    )


def test_connected_components(either_spark, rng):
    nodes = rng.sample(range(1000), 303)
    chain = nodes[:200]
    star = nodes[200:300]
    pair = nodes[300:302]
    isolated_node = nodes[302]
    edges = [
        *zip(chain, chain[1:]),
        *((node, star[0]) for node in star),
        pair,
        pair[::-1],
        (isolated_node, isolated_node),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(create_dataframe(either_spark, edges, "a int, b int"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]
