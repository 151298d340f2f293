"""Read a CSV export as numbered lines. An export has one CSV file with a header per raw table.

The export directory contains each file in one of two formats:

- `<raw table>.csv`: text, as a single file or a directory of part files ordered by name.
- `<file name>.parquet`: the same lines as (line_no, line) rows, as written by log collectors.

The header lists the columns in any order and is case-insensitive. Missing columns load as null.
A log collector may have dropped the header: if the first line of its file contains no known
column name, the declared schema's column order is assumed.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.numbering import number_in_blocks
from footfall.runtime.files import HadoopFileSystem
from footfall.runtime.session import run_concurrently
from footfall.schemas import (
    NUMBERED_LINES,
    PARTNER_CAPACITY,
    POLICIES,
    PRIMARY_KEYS,
    RAW_TABLES,
    REGISTER,
    SCHEMAS,
    VENUE_CAPACITY,
)

FILE_NAMES = {
    REGISTER: "register_csv",
    POLICIES: "policies_csv",
    VENUE_CAPACITY: "venue_capacity_csv",
    PARTNER_CAPACITY: "partner_capacity_csv",
}


class ExportRejectedError(RuntimeError):
    """The entire export was rejected, and no table was modified."""


class InvalidHeaderError(ExportRejectedError):
    """The header of `file_name` has an unknown or duplicate `column`, or is missing the primary key."""

    def __init__(self, file_name: str, column: str, reason: str):
        super().__init__(f"the header of {file_name} {reason} {column!r}")
        self.file_name = file_name
        self.column = column


@dataclass(frozen=True)
class CsvFile:
    """The CSV file for one raw table. `lines` has the columns line_no and line."""

    table: str
    header: str
    lines: DataFrame

    @property
    def name(self) -> str:
        return FILE_NAMES[self.table]

    @property
    def columns(self) -> list[str]:
        return [
            name.strip('"').lower()
            for name in self.header.removeprefix("\ufeff").split(",")
        ]

    @property
    def data_lines(self) -> DataFrame:
        """Non-empty lines excluding the header, which repeats in concatenated files."""
        return self.lines.filter(~F.col("line").isin("", self.header))


def read_export(
    spark: SparkSession, export_dir: str, tables: Iterable[str] = RAW_TABLES
) -> list[CsvFile]:
    """Read the export's files. Raise InvalidHeaderError if any header is invalid.

    Numbering a text file's lines requires a full copy, so all text file headers are validated first.
    """
    paths = _locate_files(spark, export_dir, tables)
    headers = run_concurrently(
        spark,
        *[
            partial(_read_text_header, spark, table, path)
            for table, path in paths.items()
        ],
    )
    return run_concurrently(
        spark,
        *[
            partial(_read_file, spark, *args)
            for args in zip(paths, paths.values(), headers)
        ],
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text file splits in parallel and assign line numbers starting at 1."""
    lines_df = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
    )
    return number_in_blocks(lines_df, "split", "line_no").select("line_no", "line")


def export_fingerprint(spark: SparkSession, export_dir: str) -> str:
    """Return a fingerprint of the export's file metadata for change detection, without opening any file."""
    paths = list(_locate_files(spark, export_dir, RAW_TABLES).values())
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    count, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def _read_text_header(spark: SparkSession, table: str, path: str) -> str | None:
    """Validate and return a text file's header, if any. Reading stops at the first non-empty line."""
    if path.endswith(".parquet"):
        return None
    text_df = spark.read.text(path)
    for part_uri in sorted(text_df.inputFiles()):
        # Filter by path, because reading a part file directly would treat its name as a glob pattern.
        in_part = F.col("_metadata.file_path").endswith(urlsplit(part_uri).path)
        if first_row := text_df.filter(in_part).filter("value != ''").first():
            _check_header(
                CsvFile(table, first_row.value, text_df), path.rsplit("/", 1)[-1]
            )
            return first_row.value
    return None


def _read_file(
    spark: SparkSession, table: str, path: str, header: str | None
) -> CsvFile:
    schema_columns = SCHEMAS[table].names
    is_parquet = path.endswith(".parquet")
    lines_df = (
        spark.read.schema(NUMBERED_LINES).parquet(path)
        if is_parquet
        else read_text_lines(spark, path)
    )
    if header:
        return CsvFile(table, header, lines_df)
    sorted_df = lines_df.filter("line != ''").orderBy("line_no")
    first_row = sorted_df.filter("line_no <= 1").first() or sorted_df.first()
    csv_file = CsvFile(
        table, first_row.line if first_row else ",".join(schema_columns), lines_df
    )
    if is_parquet and set(csv_file.columns).isdisjoint(schema_columns):
        return CsvFile(table, ",".join(schema_columns), lines_df)
    _check_header(csv_file, path.rsplit("/", 1)[-1])
    return csv_file


def _check_header(csv_file: CsvFile, file_name: str) -> None:
    for index, column in enumerate(csv_file.columns):
        if column not in SCHEMAS[csv_file.table].names:
            raise InvalidHeaderError(file_name, column, "has the unknown column")
        if column in csv_file.columns[:index]:
            raise InvalidHeaderError(file_name, column, "repeats the column")
    if (
        primary_key := PRIMARY_KEYS.get(csv_file.table)
    ) and primary_key not in csv_file.columns:
        raise InvalidHeaderError(file_name, primary_key, "lacks the key")


def _locate_files(
    spark: SparkSession, export_dir: str, tables: Iterable[str]
) -> dict[str, str]:
    fs = HadoopFileSystem(spark, str(export_dir))
    paths = {}
    for table in tables:
        candidates = (
            f"{export_dir}/{table}.csv",
            f"{export_dir}/{FILE_NAMES[table]}.parquet",
        )
        paths[table] = next(filter(fs.exists, candidates), None)
        if paths[table] is None:
            raise FileNotFoundError(
                f"the export has neither {candidates[0]} nor {candidates[1]}"
            )
    return paths
