"""Tests for partner capacity reallocation, validated against a brute-force search."""

import random
from collections import defaultdict
from datetime import date
from itertools import product

from footfall.reports.capacity_planning import reallocate_capacity
from footfall.reports.queries import capacity_reallocation
from tests.support import create_dataframe

FACT_SCHEMA = """
    local_date date, partner_id string, venue_id string, is_revolving boolean,
    peak_usage long, unique_checkins long, capacity long
"""


def compute_excess_usage(usages, allocation):
    return sum(
        max(usage - capacity, 0)
        for daily_usage, capacity in zip(usages, allocation)
        for usage in daily_usage
    )


def group_by_partner(proposals_df):
    rows_by_partner = defaultdict(list)
    for row in proposals_df.collect():
        rows_by_partner[row.partner_id].append(row)
    return rows_by_partner


def test_reallocation_minimizes_excess_usage(either_spark):
    rng = random.Random(0)
    usages, current_capacity, fact_rows = {}, {}, []
    for partner, venue in product("abcdefghijkl", "wxyz"):
        usages[partner, venue] = [
            rng.randint(-1, rng.choice([2, 9])) for _ in range(rng.randint(1, 8))
        ]
        for day, usage in enumerate(usages[partner, venue], start=1):
            capacity = current_capacity[partner, venue] = rng.randint(0, 4)
            # Conflicting rows for a day are deduplicated to the maximum usage and the minimum valid capacity.
            for peak_usage, row_capacity in (
                (usage, capacity + 3),
                (usage - 1, capacity),
                (99, -1),
                (99, None),
            ):
                fact_rows.append(
                    (
                        date(2024, 1, day),
                        partner,
                        venue,
                        True,
                        peak_usage,
                        0,
                        row_capacity,
                    )
                )
    fact_rows += [
        (date(2024, 1, 1), None, "w", True, 5, 0, 1),
        (date(2024, 1, 1), "a", None, True, 5, 0, 1),
    ]

    rows_by_partner = group_by_partner(
        reallocate_capacity(create_dataframe(either_spark, fact_rows, FACT_SCHEMA))
    )
    assert {
        (r.partner_id, r.venue_id): r.current_capacity
        for rows in rows_by_partner.values()
        for r in rows
    } == current_capacity
    for partner, rows in rows_by_partner.items():
        history = [usages[partner, row.venue_id] for row in rows]
        current = [row.current_capacity for row in rows]
        proposed = [row.proposed_capacity for row in rows]
        budget = sum(current)
        allocations = [
            (*prefix, budget - sum(prefix))
            for prefix in product(range(budget + 1), repeat=3)
            if sum(prefix) <= budget
        ]
        min_excess = min(
            compute_excess_usage(history, allocation) for allocation in allocations
        )
        assert (
            tuple(proposed) in allocations
            and compute_excess_usage(history, proposed) == min_excess
        )
        assert {(row.excess_before, row.excess_after) for row in rows} == {
            (compute_excess_usage(history, current), min_excess)
        }
        assert proposed == current or min_excess < compute_excess_usage(
            history, current
        )


def test_reallocation_preserves_total_capacity_per_partner(spark, sample_dir):
    partner_groups = group_by_partner(capacity_reallocation(spark, sample_dir)).values()
    for rows in partner_groups:
        assert sum(row.proposed_capacity for row in rows) == sum(
            row.current_capacity for row in rows
        )
        assert all(
            row.proposed_capacity >= 0 and row.excess_after <= row.excess_before
            for row in rows
        )
    assert any(rows[0].excess_after < rows[0].excess_before for rows in partner_groups)
