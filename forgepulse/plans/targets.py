"""The two target tables of every load: events and their per-user daily counts."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.archive_names import ALL_HOURS_MASK, hour_bitmask
from forgepulse.functions.utc import day_to_date, event_date
from forgepulse.operators.activity import (
    ACTIVITY_FIELDS,
    active_users,
    general_activity,
    with_recomputed_day,
)
from forgepulse.plans.load_log import AppendLog, HoursByDate, LoadLog
from forgepulse.schemas import DATE, INTEGER
from forgepulse.scratch import cached
from forgepulse.session import run_concurrently
from forgepulse.sources.events import parse_events
from forgepulse.warehouse.catalog import get_partition_columns
from forgepulse.warehouse.conformance import Partition
from forgepulse.warehouse.connector import ConnectorTable
from forgepulse.warehouse.journal import Journal
from forgepulse.warehouse.tables import (
    ACTIVE_USERS,
    GENERAL_ACTIVITY,
    PARQUET,
    Layout,
    Storage,
    Table,
)

# Row lineage: the source archive date (null for rows migrated from plain tables) and, if that date
# was loaded in chunks, the first hourly file of the row's chunk.
LINEAGE_COLUMNS = {"archive_date": DATE, "first_hour": INTEGER}
NO_CHUNK = -1

_TableWriter = Callable[[Table, DataFrame], object]


def with_lineage_partitions(layout: Layout) -> Layout:
    """Return the layout with the lineage columns added as subpartitions."""
    for name, data_type in LINEAGE_COLUMNS.items():
        layout = layout.also_partitioned_by(name, data_type)
    return layout


@dataclass(frozen=True)
class Batch:
    """Parsed rows for both target tables, including their ``archive_date``."""

    activity: DataFrame
    counts: DataFrame
    hours: HoursByDate


@contextmanager
def parsed(lines: DataFrame) -> Iterator[Batch]:
    """Parse lines once into a cached batch. Each archive date is aggregated as if loaded alone."""
    hours_mask = (
        hour_bitmask() if "archive_hour" in lines.columns else F.lit(ALL_HOURS_MASK)
    )
    events = parse_events(lines.withColumn("hours", hours_mask), ACTIVITY_FIELDS)
    activity = general_activity(events, keep=["archive_date", "hours"])
    with cached(activity), cached(active_users(activity, ["archive_date"])) as counts:
        # This also materializes the cache, so the two writes do not each parse the same files.
        date_masks = activity.groupBy("archive_date").agg(F.bit_or("hours")).collect()
        yield Batch(
            activity.drop("hours"),
            counts,
            {day: mask for day, mask in date_masks if day},
        )


@dataclass(frozen=True)
class Warehouse:
    """Both target tables in Spark's catalog, shared by daily runs, backfills, reloads and streams.

    Tables are partitioned by event day, but an archive also contains late-arriving events. Each
    day is therefore subpartitioned by ``LINEAGE_COLUMNS``, so a load can overwrite exactly the rows
    from its own files. Plain tables have no lineage columns and are append-only.
    """

    activity: Table
    users: Table

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        activity_table: str,
        users_table: str,
        *,
        plain: bool = False,
        storage: Storage = PARQUET,
    ) -> "Warehouse":
        """Open both tables by name, creating them if absent, and finish any interrupted rewrite."""
        plain = (
            plain
            or get_partition_columns(spark, activity_table)
            == GENERAL_ACTIVITY.partition_by
        )

        def open_table(name: str, layout: Layout) -> Table:
            layout = layout if plain else with_lineage_partitions(layout)
            return Journal(Table.create(spark, name, layout, storage)).table

        return cls(
            open_table(activity_table, GENERAL_ACTIVITY),
            open_table(users_table, ACTIVE_USERS),
        )

    @classmethod
    def in_namespace(
        cls,
        spark: SparkSession,
        namespace: str,
        *,
        plain: bool = False,
        storage: Storage = PARQUET,
    ) -> "Warehouse":
        """Open ``general_activity`` and ``active_users`` in a namespace."""
        names = f"{namespace}.general_activity", f"{namespace}.active_users"
        return cls.open(spark, *names, plain=plain, storage=storage)

    @property
    def is_plain(self) -> bool:
        return self.activity.layout == GENERAL_ACTIVITY

    @cached_property
    def log(self) -> LoadLog:
        return LoadLog(self.activity.spark, f"{self.activity.folder.path}_load_log")

    def finished_dates(self) -> set[date]:
        return self.log.finished_dates()

    def adopt(self, activity: DataFrame, counts: DataFrame) -> None:
        """Migrate rows from plain tables. They have no lineage, so no load overwrites them."""
        migrated = (
            df.withColumn("archive_date", F.lit(None).cast(DATE))
            for df in (with_recomputed_day(activity), counts)
        )
        self._write(Batch(*migrated, {}), Table.append)

    def append(self, lines: DataFrame) -> None:
        """Append the events in ``lines``. Not idempotent: a file loaded twice is stored twice."""
        with parsed(lines) as batch:
            self._write(batch, Table.append)
        self.log.add(batch.hours)

    def load(self, hours: HoursByDate, lines: DataFrame) -> None:
        """Load complete archive dates, overwriting their existing rows across all event days."""
        self.withdraw(hours)
        with parsed(lines) as batch:
            self._write(batch, _make_overwrite_writer(hours))
        self.log.add(hours, finished=True)

    def withdraw(self, dates: Collection[date]) -> None:
        """Mark dates as unfinished so that their next load overwrites their rows."""
        self._need_origin()
        self.log.forget(dates)

    def add_files(self, lines: DataFrame) -> None:
        """Incrementally load the hourly files that have not been loaded yet. Idempotent."""
        self._need_origin()
        with parsed(lines.filter(~self.log.covers())) as batch:
            if not batch.hours:
                return
            logged_hours = self.log.hours()
            loaded_masks = {
                day.isoformat(): logged_hours.get(day, 0) for day in batch.hours
            }

            def is_uncommitted(partition: Partition) -> bool:
                _, day, hour = partition
                partition_mask = (
                    ALL_HOURS_MASK if int(hour) == NO_CHUNK else 1 << int(hour)
                )
                return not loaded_masks[day] & partition_mask

            chunk_starts = (
                (day, (mask & -mask).bit_length() - 1)
                for day, mask in batch.hours.items()
            )
            first_hour_by_date = F.create_map(
                *map(F.lit, chain.from_iterable(chunk_starts))
            )
            first_hour = first_hour_by_date[F.col("archive_date")]
            self._write(
                batch,
                _make_overwrite_writer(batch.hours, is_stale=is_uncommitted),
                first_hour,
            )
        self.log.add(batch.hours)

    def tally(self, *keys: str) -> DataFrame:
        """Return ``activity_rows``, ``rollup_rows`` and ``rollup_events`` grouped by ``keys``."""
        activity = self.activity.read().withColumn("day", day_to_date(F.col("day")))
        combined = activity.select(*keys).unionByName(
            self.users.read().select(*keys, "count"), allowMissingColumns=True
        )
        return combined.groupBy(*keys).agg(
            F.count_if(F.col("count").isNull()).alias("activity_rows"),
            F.count("count").alias("rollup_rows"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("rollup_events"),
        )

    def _need_origin(self) -> None:
        if self.is_plain:
            raise ValueError(
                f"{self.activity.name} does not record where its rows came from, so it only takes "
                "appends; let a new pair of tables adopt its rows first"
            )

    def _write(
        self, batch: Batch, write: _TableWriter, first_hour: Column | int = NO_CHUNK
    ) -> None:
        def align_lineage_columns(df: DataFrame) -> DataFrame:
            if self.is_plain:
                return df.drop("archive_date")
            return df.withColumn("first_hour", F.lit(first_hour).cast(INTEGER))

        run_concurrently(
            batch.activity.sparkSession,
            lambda: write(self.activity, align_lineage_columns(batch.activity)),
            lambda: write(self.users, align_lineage_columns(batch.counts)),
        )


@dataclass(frozen=True)
class OutsideWarehouse:
    """Both tables in a warehouse that only takes appends. ``progress`` is a folder for the logs."""

    activity: ConnectorTable
    users: ConnectorTable
    progress: str | None = None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        activity_table: str,
        users_table: str,
        storage: Storage,
        progress: str | None = None,
    ) -> "OutsideWarehouse":
        activity = ConnectorTable(spark, activity_table, GENERAL_ACTIVITY, storage)
        return cls(
            activity,
            ConnectorTable(spark, users_table, ACTIVE_USERS, storage),
            progress,
        )

    def finished_dates(self) -> set[date]:
        return (
            self._log(self.activity).finished_dates()
            & self._log(self.users).finished_dates()
        )

    def append(self, lines: DataFrame) -> None:
        """Append the events in ``lines`` without updating the append logs."""
        with parsed(lines) as batch:
            for table, df in (self.activity, batch.activity), (
                self.users,
                batch.counts,
            ):
                table.append(table.check(df.drop("archive_date")))

    def load(self, hours: HoursByDate, lines: DataFrame) -> None:
        """Append complete archive dates to each table that does not have them yet."""
        with parsed(lines) as batch:
            for table, df in (self.activity, batch.activity), (
                self.users,
                batch.counts,
            ):
                self._log(table).append(hours, df)

    def withdraw(self, dates: Collection[date]) -> None:
        raise ValueError(
            f"{self.activity.name} only takes appends, so no date can be replaced"
        )

    def _log(self, table: ConnectorTable) -> AppendLog:
        if self.progress is None:
            raise ValueError(
                "catching up into an outside warehouse needs a progress folder"
            )
        return AppendLog(table, f"{self.progress}/{table.name}")


def compute_table_totals(
    warehouse: Warehouse | OutsideWarehouse, *keys: str
) -> DataFrame:
    """Return ``row_count`` and total ``events`` per ``table_name``, ``day`` and any extra keys."""
    activity = warehouse.activity.read().select(
        F.lit("general_activity").alias("table_name"),
        event_date("created_at").alias("day"),
        *keys,
        F.lit(1).alias("count"),
    )
    users = warehouse.users.read().select(F.lit("active_users"), "day", *keys, "count")
    return (
        activity.union(users)
        .groupBy("table_name", "day", *keys)
        .agg(F.count("*").alias("row_count"), F.sum("count").alias("events"))
    )


def _make_overwrite_writer(archive_dates: Collection[date], **options) -> _TableWriter:
    iso_dates = [day.isoformat() for day in archive_dates]
    return lambda table, df: table.replace(
        table.check(df), "archive_date", iso_dates, **options
    )
