"""Parse CSV lines into raw table rows, recording a rejection reason for each invalid line."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.barrier import evaluate_once
from footfall.functions.csv_text import has_strict_format, parse_value, split_record
from footfall.operators.keyed import first_per_key
from footfall.operators.lookup import join_lookup
from footfall.runtime.scratch import HIGH_COMPRESSION_CODEC, materialize_if_large
from footfall.runtime.session import run_concurrently
from footfall.runtime.sizing import is_small
from footfall.schemas import PRIMARY_KEYS, RAW_TABLES, SCHEMAS
from footfall.sources.export import CsvFile, read_export

BAD_FIELDS = "bad_fields"
BAD_VALUE = "bad_value"
MISSING_ID = "missing_id"


class ParsedFile:
    """A CSV file split into accepted rows and rejected lines. Large files are materialized to avoid reparsing."""

    def __init__(self, file: CsvFile):
        self.file = file
        validated = _validate_lines(file).withColumn(
            "is_rejected", F.col("reason").isNotNull()
        )
        self._judged = materialize_if_large(
            validated, HIGH_COMPRESSION_CODEC, by="is_rejected"
        )

    @property
    def accepted_rows(self) -> DataFrame:
        """The valid rows, deduplicated to the first line per primary key if the table has one."""
        table = self.file.table
        accepted = self._judged.filter("NOT is_rejected").select(
            "line_no", *SCHEMAS[table].names
        )
        if table in PRIMARY_KEYS:
            accepted = _deduplicate_lines(accepted, PRIMARY_KEYS[table])
        return accepted.drop("line_no")

    @property
    def rejected_lines(self) -> DataFrame:
        """The invalid lines as (file_name, line_no, line, reason). Raw text is kept for correction and resubmission."""
        file_name = F.lit(self.file.name).alias("file_name")
        return self._judged.filter("is_rejected").select(
            file_name, "line_no", "line", "reason"
        )

    @property
    def line_counts(self) -> DataFrame:
        """A single-row summary with table_name, data_lines and rejected_lines."""
        count_exprs = "COUNT(*) AS data_lines", "COUNT(reason) AS rejected_lines"
        return self._judged.selectExpr(
            f"'{self.file.table}' AS table_name", *count_exprs
        )


def parse_export(
    spark: SparkSession, export_dir: str, tables: Iterable[str] = RAW_TABLES
) -> list[ParsedFile]:
    return run_concurrently(
        spark,
        *[partial(ParsedFile, file) for file in read_export(spark, export_dir, tables)],
    )


def _deduplicate_lines(df: DataFrame, key: str) -> DataFrame:
    """Keep the first line per key. Duplicates are usually rare, so large files shuffle only keys unless many repeat."""
    if is_small(df):
        return first_per_key(df, [key], ["line_no"])
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.min("line_no").alias("first"), F.count("*").alias("lines"))
        .filter("lines > 1")
    )
    joined = join_lookup(df, duplicate_keys.drop("lines"), [key], "line_no", "left")
    return joined.filter("first IS NULL OR first = line_no").select(*df.columns)


def _validate_lines(file: CsvFile) -> DataFrame:
    """Parse and validate each data line against the table schema. Rejected lines get a `reason` and keep their text."""
    schema = SCHEMAS[file.table]
    fields = dict.fromkeys(schema.names, F.lit("")) | {
        name: F.get("fields", i) for i, name in enumerate(file.columns)
    }
    values = {
        column.name: parse_value(fields[column.name], column.dataType)
        for column in schema
    }

    reason = F.when(~F.size("fields").eqNullSafe(len(file.columns)), BAD_FIELDS)
    for column in schema:
        if has_strict_format(column.dataType):
            reason = reason.when(
                F.col(column.name).isNull() & (fields[column.name] != ""), BAD_VALUE
            )
    if file.table in PRIMARY_KEYS:
        reason = reason.when(F.col(PRIMARY_KEYS[file.table]).isNull(), MISSING_ID)

    typed = file.data_lines.withColumn(
        "fields", split_record(F.col("line"))
    ).withColumns(values)
    validated = typed.withColumn("reason", evaluate_once(reason)).drop("fields")
    return validated.withColumn(
        "line", F.when(F.col("reason").isNotNull(), F.col("line"))
    )
