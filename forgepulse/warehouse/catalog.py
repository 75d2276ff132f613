"""Catalog helpers for namespaces, table locations, partitions and identifier quoting."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from forgepulse.filesystem import Folder
from forgepulse.functions.filters import sql_literal, text_in
from forgepulse.schemas import TEXT
from forgepulse.scratch import ScratchFolder
from forgepulse.warehouse.conformance import Partition

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Daily loads and streams look up only a few dates. Above this limit, one full listing is faster.
_MAX_INDIVIDUAL_LOOKUPS = 8


def create_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, by default in the session's warehouse directory."""
    location_clause = f" LOCATION {sql_literal(location)}" if location else ""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(name)}{location_clause}"
    )


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create an empty namespace in the shared scratch folder and return its name."""
    folder = ScratchFolder(spark, "forgepulse")
    create_namespace(spark, folder.name, folder.path)
    return folder.name


def resolve_table_folder(spark: SparkSession, table_name: str) -> Folder:
    """Return a table's location within its namespace, creating the namespace if needed."""
    namespace, _, table = table_name.rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(quote_identifier(namespace)):
        create_namespace(spark, namespace)
    location = spark.catalog.getDatabase(quote_identifier(namespace)).locationUri
    return Folder(spark, f"{location}/{table.lower()}")


def get_partition_columns(spark: SparkSession, table_name: str) -> tuple[str, ...]:
    """Return a table's partition columns, or an empty tuple if none are found.

    Without a metastore the catalog starts empty in each session, so the columns of an unregistered
    table are inferred from its directory structure.
    """
    if spark.catalog.tableExists(quote_identifier(table_name)):
        columns = spark.catalog.listColumns(quote_identifier(table_name))
        return tuple(column.name for column in columns if column.isPartition)
    folder = resolve_table_folder(spark, table_name)
    segments = []
    while subdirs := folder.names("/".join([*segments, "*=*"])):
        segments.append(subdirs[0])
    return tuple(segment.partition("=")[0] for segment in segments)


def list_partitions(
    spark: SparkSession, table_name: str, column: str, values: Collection[str | None]
) -> set[Partition]:
    """Return the table's partitions whose ``column`` value is in ``values``."""

    def parse_partition_value(segment: str) -> str | None:
        value = unquote(segment.partition("=")[2])
        return None if value == _NULL_PARTITION else value

    show_partitions_sql = f"SHOW PARTITIONS {quote_identifier(table_name)}"
    if None not in values and len(values) <= _MAX_INDIVIDUAL_LOOKUPS:
        specs = (f"PARTITION ({column} = {sql_literal(value)})" for value in values)
        listings = [spark.sql(f"{show_partitions_sql} {spec}") for spec in specs]
    else:
        target_values = [
            _NULL_PARTITION if value is None else value for value in values
        ]
        partition_value = F.regexp_extract("partition", f"(?:^|/){column}=([^/]*)", 1)
        listing = spark.sql(show_partitions_sql).withColumn("own", partition_value)
        listings = [listing.filter(text_in("own", target_values, TEXT))]
    paths = (row.partition for listing in listings for row in listing.collect())
    return {tuple(map(parse_partition_value, path.split("/"))) for path in paths}


def quote_identifier(name: str) -> str:
    """Backtick-quote each part of a dot-separated SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
