"""Input tables for queries."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.models.capacity import union_capacities
from footfall.models.dimensions import build_partner_dimension, venue_dimension
from footfall.models.fact import FACT_COLUMNS, build_fact
from footfall.models.staging import STAGING
from footfall.sources.tables import read_table
from footfall.sources.warehouse import Warehouse


class InputTables:
    """Lazily loaded raw and derived tables from a data directory.

    The directory is either a warehouse or a set of raw Parquet tables. Published tables are read
    directly and the rest are derived from the raw tables, so every query supports both layouts.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir
        self._published = Warehouse(spark, data_dir).snapshot()

    def raw(self, table: str) -> DataFrame:
        if self._published.has(table):
            return self._published.read(table).select(*schemas.SCHEMAS[table].names)
        return read_table(self._spark, self._folder, table)

    def stage(self, table: str) -> DataFrame:
        """Rebuild a staged table from its raw source table."""
        source_table, transform = STAGING[table]
        return transform(self.raw(source_table))

    def staged(self, table: str) -> DataFrame:
        return (
            self._published.read(table)
            if self._published.has(table)
            else self.stage(table)
        )

    @cached_property
    def raw_tables(self) -> dict[str, DataFrame]:
        return {table: self.raw(table) for table in schemas.RAW_TABLES}

    @cached_property
    def register(self) -> DataFrame:
        return self.staged(schemas.STAGED_REGISTER)

    @cached_property
    def policies(self) -> DataFrame:
        return self.staged(schemas.STAGED_POLICIES)

    @cached_property
    def venue_capacity(self) -> DataFrame:
        return self.staged(schemas.STAGED_VENUE_CAPACITY)

    @cached_property
    def partner_capacity(self) -> DataFrame:
        return self.staged(schemas.STAGED_PARTNER_CAPACITY)

    @cached_property
    def capacities(self) -> DataFrame:
        return union_capacities(self.venue_capacity, self.partner_capacity)

    @cached_property
    def dim_partners(self) -> DataFrame:
        if self._published.has(schemas.DIM_PARTNERS):
            return self._published.read(schemas.DIM_PARTNERS)
        return build_partner_dimension(self.policies)

    @cached_property
    def dim_venues(self) -> DataFrame:
        if self._published.has(schemas.DIM_VENUES):
            return self._published.read(schemas.DIM_VENUES)
        return venue_dimension(self.register, self.policies, self.venue_capacity)

    @cached_property
    def fact(self) -> DataFrame:
        """The usage fact table without report names."""
        if self._published.has(schemas.FACT):
            return self._published.read(schemas.FACT).select(*FACT_COLUMNS)
        return build_fact(self.register, self.policies, self.capacities)
