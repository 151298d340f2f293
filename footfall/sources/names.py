"""Register published tables in the Spark catalog, so that any session can query them without this library.

Data directories are registered as partitions of an external table and exposed through a view of only
the current partitions. The view is altered atomically, so readers always see a consistent snapshot.
"""

from hashlib import sha256

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

FOLDER_SCHEMA = "footfall_folders"


def register_in_catalog(
    spark: SparkSession,
    name: str,
    schema: StructType,
    day_column: str | None,
    root: str,
    day_by_dir: dict[str, str],
) -> None:
    """Create or update the view `name` (e.g. analytics.dim_venues) over the `day_by_dir` directories under `root`."""
    schema_name, table = name.split(".")
    columns_ddl = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )
    external_table = f"{FOLDER_SCHEMA}.{table}_{sha256(f'{root} {columns_ddl} {day_column}'.encode()).hexdigest()[:12]}"
    for required_schema in (schema_name, FOLDER_SCHEMA):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {required_schema}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({columns_ddl}, folder STRING) USING parquet"
        f" PARTITIONED BY (folder{f', {day_column}' if day_column else ''}) LOCATION {_sql_string_literal(f'{root}/{table}')}"
    )

    dir_ids = {
        directory: _sql_string_literal(sha256(directory.encode()).hexdigest()[:24])
        for directory in day_by_dir
    }
    partition_specs = [
        f"PARTITION (folder = {dir_ids[directory]}{f', {day_column} = {_sql_string_literal(day)}' if day_column else ''})"
        f" LOCATION {_sql_string_literal(f'{root}/{directory}')}"
        for directory, day in day_by_dir.items()
    ]
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )

    partition_filter = (
        f"folder IN ({', '.join(dir_ids.values())})" if dir_ids else "false"
    )
    query = f"SELECT {', '.join(f'`{column}`' for column in schema.names)} FROM {external_table} WHERE {partition_filter}"
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
    )


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
