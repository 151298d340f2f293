"""Full refresh of the raw tables from an export."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.ingest.parsing import ParsedFile
from footfall.operators.keyed import union_all
from footfall.runtime.session import run_concurrently
from footfall.sources.warehouse import Snapshot, Transaction

REJECTED_LINES = "rejected_lines"


def load_export(
    transaction: Transaction, parsed: Sequence[ParsedFile], strict: bool = False
) -> bool:
    """Overwrite the raw tables for the parsed files, and quarantine invalid lines.

    If `strict`, a single invalid line in any file leaves all raw tables unchanged; the quarantine
    table is still updated to show what needs fixing. Returns whether the tables were overwritten.
    """
    write_quarantine = partial(replace_quarantine, transaction, parsed)
    load_tasks = [
        partial(transaction.replace, source.file.table, source.accepted_rows)
        for source in parsed
    ]
    if not strict:
        run_concurrently(transaction.spark, *load_tasks, write_quarantine)
        return True
    write_quarantine()
    is_valid = read_rejected_lines(transaction, *parsed).isEmpty()
    if is_valid:
        run_concurrently(transaction.spark, *load_tasks)
    return is_valid


def replace_quarantine(transaction: Transaction, parsed: Sequence[ParsedFile]) -> None:
    """Overwrite the quarantined lines for the parsed files, preserving those from other files."""
    rejected_dfs = [source.rejected_lines for source in parsed]
    if transaction.has(REJECTED_LINES):
        rejected_dfs.append(
            transaction.read(REJECTED_LINES).filter(~_is_from_files(parsed))
        )
    transaction.replace(REJECTED_LINES, union_all(rejected_dfs))


def reconcile_line_counts(
    snapshot: Snapshot, parsed: Sequence[ParsedFile]
) -> DataFrame:
    """Reconcile each table's input lines with its rejected lines and published rows. The rest are duplicate keys."""
    loaded_counts = snapshot.row_counts(
        source.file.table for source in parsed
    ).withColumnRenamed("row_count", "loaded_rows")
    duplicates_expr = "data_lines - rejected_lines - loaded_rows AS duplicate_lines"
    counts = union_all([source.line_counts for source in parsed]).join(
        loaded_counts, "table_name"
    )
    return counts.selectExpr(
        "table_name", "data_lines", "rejected_lines", duplicates_expr, "loaded_rows"
    )


def read_rejected_lines(snapshot: Snapshot, *parsed: ParsedFile) -> DataFrame:
    return snapshot.read(REJECTED_LINES).filter(_is_from_files(parsed))


def _is_from_files(parsed: Sequence[ParsedFile]) -> Column:
    return F.col("file_name").isin([source.file.name for source in parsed])
