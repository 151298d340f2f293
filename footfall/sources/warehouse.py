"""Atomic publishing of Parquet tables, so readers never see a partial write.

Spark's overwrite mode deletes a table before writing the new data, and cannot update two
tables atomically. Instead, every write here goes to a new directory,

    <root>/<table>/write_id=<id>/[<day column>=<day>/]part-*.parquet

and a small versioned manifest in `<root>/_commits` lists the directories of each table.
Creating the manifest commits the transaction. Nothing is overwritten or deleted: an interrupted
run leaves only unreferenced directories, and earlier versions remain readable.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.operators.counting import count_table_rows
from footfall.operators.probing import KEY_HASH, sorted_for_probing
from footfall.runtime.files import HadoopFileSystem
from footfall.runtime.scratch import HIGH_COMPRESSION_CODEC, create_scratch_dir
from footfall.runtime.sizing import is_small
from footfall.schemas import CATALOG_SCHEMAS
from footfall.sources.names import register_in_catalog

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# When a day partition has more directories than this, its newest and smallest ones are compacted into one.
MAX_FOLDERS_PER_DAY = 32

# Scanned rows are shuffled by day only if the output file count would otherwise exceed this times (tasks + days).
MAX_UNSHUFFLED_FILES = 32

_UNPARTITIONED = ""
_CATALOG_REGISTERED_KEY = "has_names"


class CommitConflictError(RuntimeError):
    """Raised when another writer has committed to the warehouse first."""


@dataclass(frozen=True)
class Table:
    """A table's schema and its directories per day partition. An unpartitioned table has a single entry.

    A merge-on-read table also has two SQL statements over `{rows}`: `fold` merges the rows
    of multiple appends, and `show` turns the merged rows into the view exposed to readers.
    """

    schema: dict
    day_column: str | None
    folders: dict[str, list[str]]
    fold: str | None = None
    show: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column["name"] for column in self.schema["fields"]]

    @property
    def writes(self) -> set[str]:
        """The `<table>/write_id=<id>` directories that contain the table's data."""
        return {
            "/".join(folder.split("/")[:2])
            for folders in self.folders.values()
            for folder in folders
        }


def collect_day_partitions(
    rows: DataFrame, day_column: str, shifts: Iterable[int] = (0,)
) -> set[str]:
    """Return the distinct dates in `rows`, offset by each of `shifts` days, as partition values.

    The result is bounded by the number of calendar days, so it is safe to collect.
    """
    shifted_dates = [F.date_add(day_column, shift).cast("string") for shift in shifts]
    return {
        day or NULL_PARTITION
        for row in rows.select(day_column).distinct().select(*shifted_dates).collect()
        for day in row
    }


def shift_day_partitions(
    spark: SparkSession, days: set[str], shifts: Iterable[int]
) -> set[str]:
    """Offset partition values by each of `shifts` days. Uses Spark, whose date range is wider than Python's."""
    exploded_days = F.explode(
        F.lit(sorted(days - {NULL_PARTITION})).cast("array<date>")
    ).alias("day")
    return collect_day_partitions(
        spark.range(0, 1, 1, 1).select(exploded_days), "day", shifts
    )


class Snapshot:
    """All warehouse tables as of one commit, plus the job metadata stored in `notes`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int,
        tables: dict[str, Table],
        notes: dict,
    ):
        self.spark = spark
        self.root = root
        self.version = version
        self.tables = tables
        self.notes = notes

    def has(self, name: str) -> bool:
        return name in self.tables

    def table(self, name: str) -> Table:
        if not self.has(name):
            raise LookupError(f"no table {name} is published in {self.root}")
        return self.tables[name]

    def read(self, name: str, days: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given day partitions. Other partitions are pruned before file listing."""
        table = self.table(name)
        if days is not None and table.day_column is None:
            raise ValueError(f"{name} is not stored by day")
        partitions = [
            table.folders.get(day, [])
            for day in (table.folders if days is None else days)
        ]
        unmerged_folders = [
            folder
            for folders in partitions
            if table.fold and len(folders) > 1
            for folder in folders
        ]
        direct_read_folders = [
            folder
            for folders in partitions
            if not table.fold or len(folders) == 1
            for folder in folders
        ]
        df = self._scan(name, direct_read_folders)
        if unmerged_folders:
            df = df.unionByName(
                _apply_sql(table.fold, self._scan(name, unmerged_folders))
            )
        return _apply_sql(table.show, df)

    def row_counts(self, table_names: Iterable[str]) -> DataFrame:
        """Return (table_name, row_count) for each table, including empty ones."""
        return count_table_rows(
            {name: {"row_count": self.read(name)} for name in table_names}, "table_name"
        )

    def days_written_since(self, previous: "Snapshot", name: str) -> set[str]:
        """Return the day partitions of a table that were added, rewritten or dropped since `previous`."""
        old_folders = previous.table(name).folders
        new_folders = self.table(name).folders
        return {
            day
            for day in old_folders.keys() | new_folders.keys()
            if old_folders.get(day) != new_folders.get(day)
        }

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def _update_names(self) -> None:
        for schema_name, table_names in (
            CATALOG_SCHEMAS.items() if self.notes.get(_CATALOG_REGISTERED_KEY) else ()
        ):
            for name in filter(self.has, table_names):
                table = self.table(name)
                day_by_folder = {
                    folder: day
                    for day, folders in table.folders.items()
                    for folder in folders
                }
                schema = StructType.fromJson(table.schema)
                register_in_catalog(
                    self.spark,
                    f"{schema_name}.{name}",
                    schema,
                    table.day_column,
                    self.root,
                    day_by_folder,
                )

    def _scan(self, name: str, folders: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(self.table(name).schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        if not paths:
            return (
                self.spark.range(0)
                .select(*[F.lit(None).cast(c.dataType).alias(c.name) for c in schema])
                .limit(0)
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        return reader.parquet(*paths).select(*schema.names)


class Transaction(Snapshot):
    """A set of writes that commit atomically. Reads include the transaction's own uncommitted writes.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot, fs: HadoopFileSystem):
        super().__init__(
            base.spark, base.root, base.version + 1, dict(base.tables), dict(base.notes)
        )
        self._files = fs

    def create_if_absent(
        self,
        name: str,
        schema: StructType,
        day_column: str | None = None,
        **statements: str,
    ) -> None:
        self.tables.setdefault(
            name, Table(schema.jsonValue(), day_column, {}, **statements)
        )

    def replace(
        self,
        name: str,
        rows: DataFrame,
        day_column: str | None = None,
        scanned: bool = False,
    ) -> None:
        """Create or overwrite a table.

        Set `scanned` if `rows` comes directly from a file scan, where it is worth checking whether
        the shuffle by day can be skipped.
        """
        self.tables[name] = Table(
            rows.schema.jsonValue(),
            day_column,
            self._write(name, rows, day_column, scanned),
        )

    def replace_days(self, name: str, rows: DataFrame, days: set[str]) -> None:
        """Overwrite the given day partitions with `rows`. Partitions that receive no rows are dropped."""
        table = self.table(name)
        new_folders = self._write(name, rows.select(*table.columns), table.day_column)
        if unexpected_days := new_folders.keys() - days:
            raise ValueError(
                f"{name} got rows outside the days to replace: {sorted(unexpected_days)}"
            )
        self.drop_days(name, days)
        self.tables[name].folders.update(new_folders)

    def drop_days(self, name: str, days: set[str]) -> None:
        table = self.table(name)
        retained_folders = {
            day: folders for day, folders in table.folders.items() if day not in days
        }
        self.tables[name] = replace(table, folders=retained_folders)

    def append(
        self, name: str, rows: DataFrame, day_column: str | None = None
    ) -> set[str]:
        """Append rows and return the day partitions written. A new table is partitioned by `day_column`."""
        self.create_if_absent(name, rows.schema, day_column)
        table = self.table(name)
        new_folders = self._write(name, rows.select(*table.columns), table.day_column)
        if (
            _UNPARTITIONED in new_folders
            and self._scan(name, new_folders[_UNPARTITIONED]).isEmpty()
        ):
            return set()
        updated = {
            day: table.folders.get(day, []) + folders
            for day, folders in new_folders.items()
        }
        if to_compact := {
            day: self._small_tail(folders)
            for day, folders in updated.items()
            if len(folders) > MAX_FOLDERS_PER_DAY
        }:
            small_files_df = self._scan(
                name, [folder for folders in to_compact.values() for folder in folders]
            )
            compacted = self._write(
                name,
                _apply_sql(table.fold, small_files_df).select(*table.columns),
                table.day_column,
            )
            updated |= {
                day: updated[day][: -len(folders)] + compacted[day]
                for day, folders in to_compact.items()
            }
        self.tables[name] = replace(table, folders=table.folders | updated)
        return set(new_folders)

    def _small_tail(self, folders: list[str]) -> list[str]:
        """Select the trailing directories of a day partition for compaction.

        Starts with the newer half and extends backwards while the preceding directory is no larger
        than the selection. The first directory is never included. This limits write amplification:
        a row is rewritten only when that doubles the size of its directory.
        """
        sizes = [self._files.size(f"{self.root}/{folder}") for folder in folders[1:]]
        start = max(0, len(sizes) // 2 - 1)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return folders[1 + start :]

    def _write(
        self, name: str, rows: DataFrame, day_column: str | None, scanned: bool = False
    ) -> dict[str, list[str]]:
        folder = f"{name}/write_id=w{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if KEY_HASH in rows.columns:
            writer = sorted_for_probing(rows, day_column)
        else:
            writer = _repartition_by_day(rows, day_column, scanned).write
        if day_column is None:
            writer.parquet(path, compression=HIGH_COMPRESSION_CODEC)
            return {_UNPARTITIONED: [folder]}
        writer.partitionBy(day_column).parquet(path, compression=HIGH_COMPRESSION_CODEC)
        prefix = f"{day_column}="
        partition_folders = [
            child for child in self._files.children(path) if child.startswith(prefix)
        ]
        return {
            unquote(child.removeprefix(prefix)): [f"{folder}/{child}"]
            for child in partition_folders
        }


class Warehouse:
    """A directory of published tables that supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark, str(root))
        self.root = self.files.qualified(str(root))
        self._commits = f"{self.root}/_commits"

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at `root`, defaulting to an empty, application-scoped one in shared storage."""
        return cls(spark, root or create_scratch_dir(spark, "warehouse"))

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the snapshot at `version` (default: latest). Use one snapshot for consistent reads across tables."""
        version = (
            self.files.last_numbered(self._commits) if version is None else version
        )
        if version == 0:
            return Snapshot(self.spark, self.root, 0, {}, {})
        manifest = json.loads(self.files.read(f"{self._commits}/{version}"))
        tables = {name: Table(**table) for name, table in manifest["tables"].items()}
        return Snapshot(self.spark, self.root, version, tables, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def publish(
        self, name: str, rows: DataFrame, day_column: str | None = None
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return the committed data."""
        with self.transaction() as transaction:
            transaction.replace(name, rows, day_column)
        return transaction.read(name)

    def publish_names(self) -> None:
        """Register the tables as raw.*, staging.* and analytics.* in Spark's catalog, now and after every commit.

        Replaces any entries with the same names that another warehouse registered.
        """
        with self.transaction() as transaction:
            transaction.notes[_CATALOG_REGISTERED_KEY] = True

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List write directories not referenced by the last `keep_versions` commits, for manual cleanup.

        Only directories older than these commits are listed, which excludes in-progress writes.
        """
        if keep_versions < 1:
            raise ValueError("at least the latest version has to be kept")
        retained_versions = range(1, self.snapshot().version + 1)[-keep_versions:]
        if not retained_versions:
            return []
        tables = [
            table
            for version in retained_versions
            for table in self.snapshot(version).tables.values()
        ]
        referenced_paths = {
            f"{self.root}/{folder}" for table in tables for folder in table.writes
        }
        cutoff = self.files.modified_at(f"{self._commits}/{retained_versions[0]}")
        write_paths = self.files.matching(f"{self.root}/*/write_id=*")
        return sorted(
            path
            for path in write_paths
            if path not in referenced_paths and self.files.modified_at(path) < cutoff
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes and metadata atomically. Nothing is committed if the block raises."""
        base = self.snapshot()
        transaction = Transaction(base, self.files)
        yield transaction
        if (transaction.tables, transaction.notes) != (base.tables, base.notes):
            tables = {name: asdict(table) for name, table in transaction.tables.items()}
            manifest = json.dumps({"tables": tables, "notes": transaction.notes})
            if not self.files.create_once(
                f"{self._commits}/{transaction.version}", manifest
            ):
                raise CommitConflictError(
                    f"{self.root} changed since version {base.version} was read"
                )
        transaction._update_names()


def _apply_sql(statement: str | None, rows: DataFrame) -> DataFrame:
    return rows.sparkSession.sql(statement, rows=rows) if statement else rows


def _repartition_by_day(
    rows: DataFrame, day_column: str | None, scanned: bool
) -> DataFrame:
    """Repartition by day where needed to avoid writing one file per task and day.

    A rebalance splits skewed days, but coalesces all the small ones into a single task.
    """
    if day_column is None:
        return rows
    if is_small(rows):
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, day_column
        )
    return (
        rows
        if scanned and _is_file_count_acceptable(rows, day_column)
        else rows.hint("rebalance", day_column)
    )


def _is_file_count_acceptable(rows: DataFrame, day_column: str) -> bool:
    """Check whether writing without a shuffle stays within the file count limit. Reads only the day column.

    Each task writes at most one file per day, so the count is skipped when there are few tasks.
    """
    if rows.rdd.getNumPartitions() <= MAX_UNSHUFFLED_FILES:
        return True
    task_days = rows.select(
        F.spark_partition_id().alias("_task"), day_column
    ).distinct()
    num_files, num_tasks, num_days = task_days.agg(
        F.count("*"), F.count_distinct("_task"), F.count_distinct(day_column)
    ).first()
    return num_files <= MAX_UNSHUFFLED_FILES * (num_tasks + num_days)
