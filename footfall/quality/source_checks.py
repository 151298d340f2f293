"""Data quality checks on the raw tables. All column checks for a table run in a single scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import schemas
from footfall.operators.keyed import union_all

ACCEPTED_VALUES = {
    schemas.REGISTER: {
        "event_name": schemas.EVENT_NAMES,
        "event_type": schemas.EVENT_TYPES,
    },
    schemas.POLICIES: {"access_distribution": schemas.DISTRIBUTIONS},
}

# Expected unique key of each daily table.
DAILY_KEYS = {
    schemas.POLICIES: ("date", "partner_id", "venue_id"),
    schemas.VENUE_CAPACITY: ("date", "venue_id"),
    schemas.PARTNER_CAPACITY: ("date", "partner_id"),
}


@dataclass(frozen=True)
class ColumnCheck:
    """A validation rule for one column. `violated` is the SQL predicate that matches failing rows."""

    column: str
    name: str
    violated: str

    def labelled(self, *fields: str) -> str:
        """Return a SQL struct expression with the column name and check name, followed by `fields`."""
        return f"STRUCT('{self.column}' AS column_name, '{self.name}' AS check_name, {', '.join(fields)})"


def get_column_checks(table: str) -> list[ColumnCheck]:
    """Return a `not_null` check per column plus any `accepted_values` checks. Nulls fail only `not_null`."""
    not_null_checks = [
        ColumnCheck(column, "not_null", f"`{column}` IS NULL")
        for column in schemas.SCHEMAS[table].names
    ]
    accepted_values_checks = [
        ColumnCheck(
            column,
            "accepted_values",
            f"`{column}` NOT IN ({', '.join(map(repr, values))})",
        )
        for column, values in ACCEPTED_VALUES.get(table, {}).items()
    ]
    return not_null_checks + accepted_values_checks


def count_violations(df: DataFrame, table: str, by: Sequence[str] = ()) -> DataFrame:
    """Return (`by`, rows_checked, column_name, check_name, violations) for each check, including zero counts."""
    count_exprs = [
        check.labelled(f"COUNT_IF({check.violated}) AS violations")
        for check in get_column_checks(table)
    ]
    counts = df.groupBy(*by).agg(
        F.count("*").alias("rows_checked"),
        F.array(*map(F.expr, count_exprs)).alias("checks"),
    )
    return counts.select(*by, "rows_checked", F.inline("checks"))


def build_source_report(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Return the violation count and pass/fail result for each table, column and check."""
    counts = [
        count_violations(df, name).withColumn("table_name", F.lit(name))
        for name, df in raw_tables.items()
    ]
    return union_all(counts).selectExpr(
        "table_name",
        "column_name",
        "check_name",
        "violations",
        "violations = 0 AS passed",
    )


def find_violating_rows(
    df: DataFrame, table: str, id_columns: Sequence[str]
) -> DataFrame:
    """Return (`id_columns`, column_name, check_name, bad_value) for each row and failed check."""
    checks = get_column_checks(table)
    check_results = [
        F.expr(
            check.labelled(
                f"CAST(`{check.column}` AS STRING) AS bad_value",
                f"{check.violated} AS violated",
            )
        )
        for check in checks
    ]
    invalid_df = df.filter(" OR ".join(check.violated for check in checks))
    return (
        invalid_df.select(*id_columns, F.inline(F.array(*check_results)))
        .filter("violated")
        .drop("violated")
    )


def find_conflicting_keys(df: DataFrame, table: str) -> DataFrame:
    """Return keys with conflicting rows in a daily table. Staging keeps all variants, so they cause join fan-out."""
    keys = DAILY_KEYS[table]
    variants = (
        df.dropna(subset=keys).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    key_counts = variants.groupBy(*keys).agg(
        F.count("*").alias("variants"), F.sum("copies").alias("raw_rows")
    )
    id_exprs = [
        name if name in keys else f"CAST(NULL AS STRING) AS {name}"
        for name in ("partner_id", "venue_id")
    ]
    return key_counts.filter("variants > 1").selectExpr(
        f"'{table}' AS table_name", "date", *id_exprs, "variants", "raw_rows"
    )
