"""Daily load that reads one input and appends to the activity and users tables."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.activity import ACTIVITY_FIELDS, general_activity
from forgepulse.plans.targets import OutsideWarehouse, Warehouse
from forgepulse.sources.archives import read_archives
from forgepulse.sources.events import parse_events
from forgepulse.warehouse.tables import PARQUET, Storage


def activity_from_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into activity rows, preserving their ``archive_date`` column."""
    return general_activity(parse_events(lines, ACTIVITY_FIELDS), keep=["archive_date"])


def run_daily(
    spark: SparkSession,
    input_file: str,
    activity_table: str,
    users_table: str,
    *,
    plain: bool = False,
    storage: Storage = PARQUET,
) -> Warehouse:
    """Append events from an archive file, glob or directory, and their counts, to two tables."""
    warehouse = Warehouse.open(
        spark, activity_table, users_table, plain=plain, storage=storage
    )
    warehouse.append(read_archives(spark, input_file))
    return warehouse


def run_daily_through_connector(
    spark: SparkSession,
    input_file: str,
    activity_table: str,
    users_table: str,
    connector: Storage,
) -> None:
    """Like ``run_daily``, but append to two tables in an external warehouse."""
    warehouse = OutsideWarehouse.open(spark, activity_table, users_table, connector)
    warehouse.append(read_archives(spark, input_file))
