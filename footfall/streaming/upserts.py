"""Two upsert strategies for applying a batch to a table. Both are append-only, so a batch writes only its changes.

A day's appends are merged on read, and the warehouse compacts them once enough accumulate.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.warehouse import Transaction


def upsert_counts(
    transaction: Transaction,
    table: str,
    counts_df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    greatest: Sequence[str] = (),
    latest: Sequence[str] = (),
    derived: Sequence[str] = (),
) -> None:
    """Upsert a batch's `counts_df`, which must have one row per key.

    Non-key columns are summed, except those in `greatest` (maximum value) and `latest` (most recent value).
    The SQL expressions in `derived` are added as columns on read.
    """
    versioned_df = counts_df.withColumn("_version", F.lit(transaction.version))
    agg_overrides = {name: f"MAX({name})" for name in (*greatest, "_version")}
    agg_overrides |= {name: f"MAX_BY({name}, _version)" for name in latest}
    select_exprs = [
        name if name in keys else f"{agg_overrides.get(name, f'SUM({name})')} AS {name}"
        for name in versioned_df.columns
    ]
    transaction.create_if_absent(
        table,
        versioned_df.schema,
        date_column,
        fold=f"SELECT {', '.join(select_exprs)} FROM {{rows}} GROUP BY {', '.join(keys)}",
        show=f"SELECT {', '.join([*counts_df.columns, *derived])} FROM {{rows}}",
    )
    transaction.append(table, versioned_df)


def replace_groups(
    transaction: Transaction,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    date_column: str,
    deleted_keys_df: DataFrame | None = None,
) -> None:
    """Overwrite the rows for each key and date in `df`, and delete groups that appear only in `deleted_keys_df`."""
    changes_df = df.withColumn("_is_row", F.lit(True))
    if deleted_keys_df is not None:
        changes_df = changes_df.unionByName(
            deleted_keys_df.withColumn("_is_row", F.lit(False)),
            allowMissingColumns=True,
        )
    changes_df = changes_df.withColumn("_version", F.lit(transaction.version))
    version_rank = f"RANK() OVER (PARTITION BY {', '.join(dict.fromkeys([*keys, date_column]))} ORDER BY _version DESC)"
    transaction.create_if_absent(
        table,
        changes_df.schema,
        date_column,
        fold=f"SELECT * EXCEPT (_age) FROM (SELECT *, {version_rank} AS _age FROM {{rows}}) WHERE _age = 1",
        show=f"SELECT {', '.join(df.columns)} FROM {{rows}} WHERE _is_row",
    )
    transaction.append(table, changes_df)
