"""Partitioned, clustered tables in Spark's catalog."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from forgepulse import schemas
from forgepulse.filesystem import Folder
from forgepulse.functions.filters import sql_literal
from forgepulse.session import session_settings
from forgepulse.warehouse.catalog import (
    get_partition_columns,
    create_scratch_namespace,
    quote_identifier,
    list_partitions,
    resolve_table_folder,
)
from forgepulse.warehouse.conformance import (
    ValidatedRows,
    Partition,
    validate_rows,
    conform_to_schema,
)
from forgepulse.warehouse.files import cluster_rows, pack_rows_into_files

# Inserts read these from the session config only and ignore them as write options.
_WRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # The default INT96 encoding has no statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class Layout:
    """A table's schema, partition columns and clustering (sort) columns."""

    schema: StructType
    partition_by: tuple[str, ...]
    cluster_by: tuple[str, ...]

    def with_column(self, name: str, data_type: DataType) -> "Layout":
        return replace(
            self, schema=schemas.extend_schema(self.schema, **{name: data_type})
        )

    def also_partitioned_by(self, name: str, data_type: DataType) -> "Layout":
        """Return a copy of the layout with a new column added as the last partition column."""
        return replace(
            self.with_column(name, data_type), partition_by=(*self.partition_by, name)
        )


GENERAL_ACTIVITY = Layout(
    schemas.GENERAL_ACTIVITY, ("day",), ("event_type", "created_at")
)
ACTIVE_USERS = Layout(schemas.ACTIVE_USERS, ("day",), ("username", "user_id"))


@dataclass(frozen=True)
class Storage:
    """The file format of a new table and its write options, such as compression."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = Storage()


@dataclass(frozen=True)
class Table:
    """A catalog table that enforces its schema on write.

    A write scans the input twice, to validate it and to write it, with a sampling pass in between
    if a partition needs several files. Cache or materialize inputs that are expensive to compute.
    """

    spark: SparkSession
    name: str
    layout: Layout

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, layout: Layout, storage: Storage = PARQUET
    ) -> "Table":
        """Open ``namespace.table``, creating both if needed. Existing data is preserved."""
        table = cls(spark, name, layout)
        existing_partition_cols = get_partition_columns(spark, name)
        table_exists = spark.catalog.tableExists(table._sql_name)
        if (
            existing_partition_cols or table_exists
        ) and existing_partition_cols != layout.partition_by:
            raise ValueError(
                f"{name} is partitioned by {existing_partition_cols}, not by {layout.partition_by}"
            )
        if table_exists:
            conform_to_schema(spark.table(table._sql_name), layout.schema)
        else:
            table._declare(storage)
            if existing_partition_cols:
                spark.catalog.recoverPartitions(table._sql_name)
        return table

    @cached_property
    def folder(self) -> Folder:
        return resolve_table_folder(self.spark, self.name)

    def read(self) -> DataFrame:
        """Read the table with its columns in the declared order."""
        return self.spark.table(self._sql_name).select(*self.layout.schema.names)

    def check(self, df: DataFrame) -> ValidatedRows:
        """Validate rows against the layout, or raise ``SchemaMismatchError``. Nothing is written."""
        return validate_rows(df, self.layout.schema, self.layout.partition_by)

    def append(self, df: DataFrame) -> int:
        """Append all rows or none, and return the number of rows written."""
        return self._insert(self.check(df), overwrite=False)

    def overwrite_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written."""
        return self._insert(self.check(df), overwrite=True)

    def replace(
        self,
        validated: ValidatedRows,
        column: str,
        values: Collection[str | None],
        *,
        is_stale: Callable[[Partition], bool] = lambda partition: True,
        rows_per_file: int | None = None,
    ) -> int:
        """Replace the partitions whose ``column`` is in ``values`` with new rows for those values.

        Unlike a dynamic partition overwrite, this also drops stale partitions that get no new rows.
        ``rows_per_file`` packs files to that size and requires rows read directly from Parquet.
        """
        existing_partitions = list_partitions(self.spark, self.name, column, values)
        rows_written = self._insert(
            validated, overwrite=True, rows_per_file=rows_per_file
        )
        for partition in filter(
            is_stale, existing_partitions.difference(validated.partition_sizes)
        ):
            self._vacate(partition)
        return rows_written

    @property
    def _sql_name(self) -> str:
        return quote_identifier(self.name)

    def _declare(self, storage: Storage) -> None:
        options = ", ".join(
            f"{sql_literal(key)} = {sql_literal(value)}"
            for key, value in {**storage.options, "path": self.folder.path}.items()
        )
        # TIMESTAMP in the DDL must resolve to TIMESTAMP_LTZ, regardless of the session default.
        with session_settings(self.spark, {"spark.sql.timestampType": "TIMESTAMP_LTZ"}):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._sql_name} ({self.layout.schema.toDDL()}) "
                f"USING {storage.format} OPTIONS ({options}) "
                f"PARTITIONED BY ({', '.join(self.layout.partition_by)})"
            )

    def _insert(
        self,
        validated: ValidatedRows,
        overwrite: bool,
        rows_per_file: int | None = None,
    ) -> int:
        if not validated.count:
            return 0
        layout_cols = (self.layout.partition_by, self.layout.cluster_by)
        settings = dict(_WRITE_SETTINGS)
        if rows_per_file is None:
            df = cluster_rows(validated, *layout_cols)
        else:
            df = pack_rows_into_files(validated, *layout_cols, rows_per_file)
            settings["spark.sql.files.maxRecordsPerFile"] = str(rows_per_file)
        with session_settings(df.sparkSession, settings):
            aligned_df = df.select(*self.spark.table(self._sql_name).columns)
            aligned_df.write.insertInto(self._sql_name, overwrite)
        # Streaming micro-batches use their own SparkSession, so refresh the table in this one.
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self._sql_name)
        return validated.count

    def _vacate(self, partition: Partition) -> None:
        partition_values = dict(zip(self.layout.partition_by, partition))
        spec = ", ".join(
            f"{key} = {sql_literal(value)}" for key, value in partition_values.items()
        )
        nulls = ", ".join(
            "NULL" for name in self.layout.schema.names if name not in partition_values
        )
        table_name = self._sql_name
        self.spark.sql(
            f"INSERT OVERWRITE {table_name} PARTITION ({spec}) SELECT {nulls} WHERE false"
        )
        self.spark.sql(f"ALTER TABLE {table_name} DROP IF EXISTS PARTITION ({spec})")


def create_scratch_table(spark: SparkSession, name: str, layout: Layout) -> Table:
    """Create an empty table in a new scratch namespace."""
    return Table.create(spark, f"{create_scratch_namespace(spark)}.{name}", layout)
