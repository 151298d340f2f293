"""Skew-tolerant running aggregates and lead over ordered groups.

A window sends each group to one task, so a busy venue or a shared guest pass causes severe skew.
`OrderedGroups` first samples a few rows as split points, like a range partitioner. A group with
several split points is hot: it is windowed slice by slice, and values that cross a slice boundary
(a running total, the next row) are joined on afterwards. Other groups are not split and need no
second step. Split points use the full sort order, so even a million rows with the same timestamp
can be split. The sample size also determines how many tasks the sort needs.

Sampling only affects how work is partitioned: every row is processed, and any choice of split points
gives the same result. They are materialized first, so a retried task splits its rows the same way.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.barrier import evaluate_once
from footfall.operators.keyed import join_on
from footfall.runtime.scratch import materialize
from footfall.runtime.sizing import is_small, get_slice_rows, repartition_by_row_count

# Maximum total number of split points. Only hot groups are split, so slices grow only when those
# groups alone exceed the limit. Every broadcast in this module has at most two rows per split point.
MAX_CUTS = 100_000
_MIN_SPLITS_PER_HOT_GROUP = 4
_SAMPLE_FLAG_COLUMN = "_drawn"
_TEMP_COLUMNS = ("_slice", "_is_hot", "_hash", "_carry", _SAMPLE_FLAG_COLUMN)


def with_sample_flag(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Flag the rows sampled as candidate split points, about one per slice.

    If the flag is stored with the table, hot group detection skips all pages without a flagged row.
    """
    # Unlike random sampling, hash-based sampling lets the filter be pushed down through joins to the scan.
    return rows.withColumn(
        _SAMPLE_FLAG_COLUMN,
        F.pmod(F.xxhash64(*order), F.lit(get_slice_rows(rows.sparkSession))) == 0,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` (null-safe) and sorted within each group by `order`."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _cuts: DataFrame | None
    _estimated_rows: int = 0

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Group `rows` and detect hot groups, which costs one column-pruned scan unless the input is small.

        Rows that tie on all `order` columns cannot be split, so `order` should include an id.
        """
        groups = cls(rows, tuple(keys), tuple(order), None)
        return groups if is_small(rows) else groups._cut_hot_groups()

    @property
    def has_hot_groups(self) -> bool:
        return self._cuts is not None

    def with_running_sum(
        self, name: str, step: Column, ties_together: bool = False
    ) -> DataFrame:
        """Add the running sum of `step` within each group, including the current row.

        Rows that tie on all order columns accumulate one by one (ROWS frame), unless `ties_together` (RANGE frame).
        """
        merge_expr = F.col(name) + F.coalesce("_carry", F.lit(0))
        return self._with_running(name, step, F.sum, merge_expr, ties_together)

    def with_running_max(self, name: str, value: Column) -> DataFrame:
        """Add the running maximum of `value` within each group, including the current row and ignoring nulls."""
        return self._with_running(
            name, value, F.max, F.greatest(name, "_carry"), ties_together=False
        )

    def with_next(self, name: str) -> DataFrame:
        """Add a struct of the next row's order columns; null on a group's last row."""
        df = self._shuffled().withColumn(
            name, F.lead(self._position()).over(self._sorted_slice())
        )
        if self.has_hot_groups:
            # A slice ends just before a split point, which is itself the next row of the group.
            next_slice_starts = self._cuts.select(
                *self._keys, F.posexplode("_cuts").alias("_slice", "_carry")
            )
            df = self._stitch(df, next_slice_starts, name, F.coalesce(name, "_carry"))
        return df.drop(*_TEMP_COLUMNS)

    def summarize(self, step: Column, **sums: Column) -> DataFrame:
        """Summarize the running sum of `step` in a single pass, returning one row per group.

        The result has `net` (the final value), `highest` and `lowest` (the maximum and minimum after
        any row), `highest_at` (the order columns of the first row to reach the maximum), and the
        total of each expression in `sums`.
        """
        running_window = self._sorted_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_sums = self._shuffled().withColumns(
            {"_level": F.sum(step).over(running_window), "_at": self._position()}
        )
        sum_exprs = [
            F.sum(value).alias(name) for name, value in {"net": step, **sums}.items()
        ]
        slice_stats = running_sums.groupBy("_hash", *self._slice_keys()).agg(
            *_min_max_aggregates("_level", "_level", "_at"), *sum_exprs
        )
        if not self.has_hot_groups:
            return slice_stats.drop("_hash")
        slice_offset = F.coalesce(F.sum("net").over(self._earlier_slices()), F.lit(0))
        min_max_exprs = _min_max_aggregates(
            "_start + highest", "_start + lowest", "highest_at"
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("net", *sums)]
        return (
            slice_stats.withColumn("_start", slice_offset)
            .groupBy(*self._keys)
            .agg(*min_max_exprs, *sum_exprs)
        )

    def _draw(self) -> DataFrame:
        """Sample about one row per slice, returning its keys and its sort position as `_cut`."""
        flagged_df = (
            self._rows
            if _SAMPLE_FLAG_COLUMN in self._rows.columns
            else with_sample_flag(self._rows, self._order)
        )
        return materialize(
            flagged_df.filter(F.col(_SAMPLE_FLAG_COLUMN))
            .select(*self._keys, self._position().alias("_cut"))
            .distinct()
        )

    def _choose_cuts(self, sample_df: DataFrame) -> DataFrame:
        """Return each hot group's sorted split points as `_cuts`, their count roughly proportional to group size."""
        hot_groups = (
            sample_df.groupBy(*self._keys)
            .agg(F.count("*").alias("_draws"))
            .filter(F.col("_draws") >= _MIN_SPLITS_PER_HOT_GROUP)
            .orderBy(F.desc("_draws"), *self._keys)
            .limit(MAX_CUTS // _MIN_SPLITS_PER_HOT_GROUP)
        )
        return materialize(
            join_on(sample_df, F.broadcast(hot_groups), self._keys, "left_semi")
            .orderBy(F.xxhash64(*self._keys, "_cut"))
            .limit(MAX_CUTS)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_list("_cut")).alias("_cuts"))
        )

    def _cut_hot_groups(self) -> "OrderedGroups":
        rows_per_slice = get_slice_rows(self._rows.sparkSession)
        sample_df = self._draw()
        sized_groups = replace(self, _estimated_rows=sample_df.count() * rows_per_slice)
        split_points = self._choose_cuts(sample_df)
        (max_splits_per_group,) = split_points.agg(F.max(F.size("_cuts"))).first()
        if max_splits_per_group is None:
            return sized_groups

        # Binary search: a row's slice index is the number of its group's split points at or before it.
        df = join_on(
            self._rows, F.broadcast(split_points), self._keys, "left"
        ).withColumns(
            {
                "_slice": F.lit(0),
                "_is_hot": F.col("_cuts").isNotNull(),
                "_at": self._position(),
            }
        )
        for bit in reversed(range(max_splits_per_group.bit_length())):
            at_or_after_split = f"GET(_cuts, _slice | {2**bit - 1}) <= _at"
            df = df.withColumn(
                "_slice", F.expr(f"IF({at_or_after_split}, _slice | {2**bit}, _slice)")
            )
        # If inlined into a single expression, the search would triple in size with every iteration.
        df = df.drop("_cuts", "_at").withColumn(
            "_slice", evaluate_once(F.col("_slice"))
        )
        return replace(sized_groups, _rows=df, _cuts=split_points)

    def _with_running(
        self,
        name: str,
        value: Column,
        agg_func: Callable[[Column], Column],
        merge_expr: Column,
        ties_together: bool,
    ) -> DataFrame:
        frame_between = (
            self._sorted_slice().rangeBetween
            if ties_together
            else self._sorted_slice().rowsBetween
        )
        running_window = frame_between(Window.unboundedPreceding, Window.currentRow)
        df = self._shuffled().withColumn(name, agg_func(value).over(running_window))
        if self.has_hot_groups:
            slice_aggregates = (
                self._rows.filter("_is_hot")
                .groupBy(*self._slice_keys())
                .agg(agg_func(value).alias("_carry"))
            )
            carry_df = slice_aggregates.withColumn(
                "_carry", agg_func(F.col("_carry")).over(self._earlier_slices())
            )
            df = self._stitch(df, carry_df, name, merge_expr)
        return df.drop(*_TEMP_COLUMNS)

    def _stitch(
        self, rows: DataFrame, carry_df: DataFrame, name: str, merge_expr: Column
    ) -> DataFrame:
        return join_on(
            rows, F.broadcast(carry_df), self._slice_keys(), "left"
        ).withColumn(name, merge_expr)

    def _shuffled(self) -> DataFrame:
        """Repartition by the slice keys and add their hash as the leading sort key.

        Spark sorts fastest when the leading key has high cardinality, which a hash has and a date does not.
        """
        keys = self._slice_keys()
        return repartition_by_row_count(
            self._rows, keys, self._estimated_rows
        ).withColumn("_hash", F.xxhash64(*keys))

    def _slice_keys(self) -> list[str]:
        return [*self._keys, "_slice"] if self.has_hot_groups else list(self._keys)

    def _sorted_slice(self) -> WindowSpec:
        return Window.partitionBy("_hash", *self._slice_keys()).orderBy(*self._order)

    def _earlier_slices(self) -> WindowSpec:
        return (
            Window.partitionBy(*self._keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _position(self) -> Column:
        return F.struct(*self._order)


def _min_max_aggregates(
    high_expr: str, low_expr: str, position_expr: str
) -> list[Column]:
    return [
        F.expr(f"MAX({high_expr}) AS highest"),
        F.expr(f"MIN({low_expr}) AS lowest"),
        F.expr(
            f"MIN(STRUCT(-({high_expr}) AS depth, {position_expr} AS at)).at AS highest_at"
        ),
    ]
