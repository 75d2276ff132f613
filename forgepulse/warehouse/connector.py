"""Tables in an external warehouse, accessed through a data source format and its options."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forgepulse.filesystem import Folder
from forgepulse.session import create_local_df
from forgepulse.warehouse.conformance import ValidatedRows, validate_rows
from forgepulse.warehouse.files import cluster_rows
from forgepulse.warehouse.tables import Layout, Storage


@dataclass(frozen=True)
class ConnectorTable:
    """An append-only table outside the session catalog.

    ``storage`` specifies the connector and its options, and the table name is passed as ``table``.
    If the options include a ``path``, the table is instead stored as files under ``<path>/<name>``.
    """

    spark: SparkSession
    name: str
    layout: Layout
    storage: Storage

    def check(self, df: DataFrame) -> ValidatedRows:
        return validate_rows(df, self.layout.schema, self.layout.partition_by)

    def append(self, validated: ValidatedRows) -> None:
        storage = self.storage
        partition_by = self.layout.partition_by
        if not validated.count:
            return
        if self._folder is None:
            writer = validated.rows.write.options(**storage.options, table=self.name)
        else:
            writer = cluster_rows(validated, partition_by, self.layout.cluster_by).write
            writer = writer.partitionBy(*partition_by).options(**self._file_options)
        writer.save(format=storage.format, mode="append")

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.storage.format)
        schema = self.layout.schema
        if self._folder is None:
            return reader.load(**self.storage.options, table=self.name).select(
                schema.names
            )
        if not self._folder.exists():
            return create_local_df(self.spark, [], schema)
        return (
            reader.options(**self._file_options)
            .load(schema=schema)
            .select(schema.names)
        )

    @property
    def _folder(self) -> Folder | None:
        root = self.storage.options.get("path")
        return None if root is None else Folder(self.spark, f"{root}/{self.name}")

    @property
    def _file_options(self) -> dict[str, str]:
        return {**self.storage.options, "path": self._folder.path}
