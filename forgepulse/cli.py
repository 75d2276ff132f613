"""Load and analyse the public event log of a code-hosting site."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.operators.activity import filter_activity, sql_over_activity
from forgepulse.periods import Period
from forgepulse.plans.backfill import DATES_PER_GROUP, Loader
from forgepulse.plans.daily import run_daily, run_daily_through_connector
from forgepulse.plans.quarantine import validate_lines
from forgepulse.plans.targets import (
    OutsideWarehouse,
    Warehouse,
    with_lineage_partitions,
)
from forgepulse.plans.upkeep import COMPACT_ROWS_PER_FILE, compact, rebuild_user_counts
from forgepulse.quality.consistency import reconcile
from forgepulse.quality.coverage import missing_hours
from forgepulse.registry import get_all_queries
from forgepulse.reports.busiest import activity_report
from forgepulse.session import build_session
from forgepulse.sources.archives import (
    list_hourly_files,
    read_all_files,
    read_archives,
    read_hourly_files,
    stream_hourly_files,
)
from forgepulse.sources.lake import Lake
from forgepulse.sources.raw_area import RawArea
from forgepulse.streaming import runner
from forgepulse.streaming.loads import ingest_archives
from forgepulse.warehouse.catalog import get_partition_columns
from forgepulse.warehouse.tables import (
    ACTIVE_USERS,
    GENERAL_ACTIVITY,
    Layout,
    Storage,
    Table,
)

Arguments = argparse.Namespace

_log = logging.getLogger(__name__)

_REQUIRED_ARGUMENTS = {
    "input_file": (str, "archive file, glob or folder"),
    "general_activity": (str, "event-level table, as namespace.table"),
    "active_users": (str, "table of per-user daily counts, as namespace.table"),
    "activity_from": (str, "folder of a plain event-level table or an export of one"),
    "users_from": (str, "folder of a plain table of counts or an export of one"),
    "source": (str, "folder of downloaded hourly files"),
    "raw_root": (str, "folder of the raw area"),
    "target": (str, "new folder to write to"),
    "checkpoint": (str, "folder for the stream's progress"),
    "data_dir": (str, "folder of the Parquet data sets"),
    "start": (date.fromisoformat, "first date, as YYYY-MM-DD"),
    "end": (date.fromisoformat, "last date, included"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or a new one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("forgepulse").setLevel(logging.INFO)
    result = arguments.run(
        spark or build_session(f"forgepulse {arguments.command}"), arguments
    )
    if result is None:
        return
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)


def _daily(spark: SparkSession, arguments: Arguments) -> None:
    """Append the events of an archive, and their per-user counts, to the two tables."""
    job = (
        spark,
        arguments.input_file,
        arguments.general_activity,
        arguments.active_users,
    )
    if arguments.connector:
        run_daily_through_connector(*job, _build_connector_storage(arguments))
    else:
        run_daily(*job, plain=arguments.plain, storage=_build_storage(arguments))


def _land(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Store hourly files unparsed in the raw area, replacing the dates that they cover."""
    raw = RawArea(spark, arguments.raw_root)
    raw.land(read_hourly_files(spark, arguments.source))
    return raw.inventory(list_hourly_files(spark, arguments.source))


def _adopt(spark: SparkSession, arguments: Arguments) -> None:
    """Start two new tables, which every kind of load can share, with the rows of older ones."""
    warehouse = _open_warehouse(spark, arguments)
    if not (warehouse.activity.read().isEmpty() and warehouse.users.read().isEmpty()):
        raise SystemExit("only empty tables can adopt rows")

    def read(path: str, layout: Layout) -> DataFrame:
        return spark.read.load(path, arguments.format, layout.schema).select(
            layout.schema.names
        )

    activity = read(arguments.activity_from, GENERAL_ACTIVITY)
    warehouse.adopt(activity, read(arguments.users_from, ACTIVE_USERS))


def _backfill(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load every date of a period that is not finished, and repair half-written ones."""
    if arguments.connector:
        tables = arguments.general_activity, arguments.active_users
        warehouse = OutsideWarehouse.open(
            spark, *tables, _build_connector_storage(arguments), arguments.progress
        )
    else:
        warehouse = _open_warehouse(spark, arguments)
    loader = Loader(
        _open_raw_source(spark, arguments), warehouse, arguments.dates_per_group
    )
    period = Period(arguments.start, arguments.end)
    lines = arguments.source and read_archives(spark, arguments.source, period.dates())
    return loader.describe(loader.backfill(period, lines))


def _reload(spark: SparkSession, arguments: Arguments) -> None:
    """Load dates again, in place of all that they brought before."""
    lines = arguments.source and read_archives(spark, arguments.source, arguments.dates)
    Loader(
        _open_raw_source(spark, arguments), _open_warehouse(spark, arguments)
    ).reload(arguments.dates, lines)


def _validate(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Split downloaded files into typed events and a quarantine of bad lines."""
    lines = read_all_files(spark, arguments.source)
    return validate_lines(lines, arguments.target).verdict_counts()


def _ingest(spark: SparkSession, arguments: Arguments) -> None:
    """Load hourly files as they arrive in a folder, each exactly once."""
    lines = stream_hourly_files(spark, arguments.source, arguments.files_per_batch)
    job = ingest_archives(lines, _open_warehouse(spark, arguments))
    runner.await_queries(
        runner.start(spark, job, arguments.checkpoint, every=arguments.every)
    )


def _report(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Name a period's busiest day and weekday, overall and per event type."""
    period = Period(arguments.start, arguments.end)
    activity = filter_activity(
        _read_activity(spark, arguments), period.first, period.last, arguments.types
    )
    report = activity_report(activity, period, arguments.top)
    return report.orderBy(
        "question", "event_type", "events", ascending=[True, True, False]
    )


def _gaps(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the hours of a period for which the warehouse has no event."""
    period = Period(arguments.start, arguments.end)
    activity = filter_activity(
        _read_activity(spark, arguments), period.first, period.last
    )
    return missing_hours(activity, period).orderBy("day", "hour")


def _reconcile(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the days and event types on which the two tables disagree."""
    activity = _read_activity(spark, arguments)
    warehouse = _open_warehouse(spark, arguments)
    if arguments.repair:
        for day in sorted(
            rebuild_user_counts(warehouse.users, activity).need_reload, key=str
        ):
            _log.warning(
                "the events of %s are doubled or incomplete: reload their archives", day
            )
    differences = reconcile(activity, warehouse.users.read()).filter(
        "status != 'match'"
    )
    return differences.orderBy("day", "event_type")


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Merge the small files of both tables and restore their order."""
    warehouse = _open_warehouse(spark, arguments)
    for table in warehouse.activity, warehouse.users:
        _log.info(
            "%s: %d days rewritten",
            table.name,
            len(compact(table, arguments.rows_per_file)),
        )


def _sql(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run SQL that sees the event-level table as gen_activity."""
    return sql_over_activity(_read_activity(spark, arguments), arguments.text)


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a ready-made query on a folder of Parquet data sets."""
    return get_all_queries()[arguments.name](spark, arguments.data_dir)


def _build_storage(arguments: Arguments) -> Storage:
    return Storage(arguments.format, dict(arguments.option))


def _build_connector_storage(arguments: Arguments) -> Storage:
    return Storage(arguments.connector, dict(arguments.option))


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    tables = arguments.general_activity, arguments.active_users
    return Warehouse.open(spark, *tables, storage=_build_storage(arguments))


def _open_raw_source(spark: SparkSession, arguments: Arguments) -> RawArea | Lake:
    if arguments.raw_root:
        return RawArea(spark, arguments.raw_root)
    if arguments.source:
        raise SystemExit(
            "a lake is read in place, so nothing can be landed from --source"
        )
    return Lake(spark, arguments.lake)


def _read_activity(spark: SparkSession, arguments: Arguments) -> DataFrame:
    name = arguments.general_activity
    layouts = GENERAL_ACTIVITY, with_lineage_partitions(GENERAL_ACTIVITY)
    layout = {known.partition_by: known for known in layouts}.get(
        get_partition_columns(spark, name)
    )
    if layout is None:
        raise SystemExit(
            f"{name} is no table of activity, or nothing was loaded into it"
        )
    return Table.create(spark, name, layout, _build_storage(arguments)).read()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgepulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(run: Callable, *required: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name in required:
            kind, text = _REQUIRED_ARGUMENTS[name]
            sub.add_argument(f"--{name}", required=True, type=kind, help=text)
        if "general_activity" in required:
            sub.add_argument(
                "--format", default="parquet", help="file format of the tables"
            )
            sub.add_argument(
                "--option",
                nargs=2,
                action="append",
                default=[],
                metavar=("KEY", "VALUE"),
                help="a write option of new tables",
            )
        if inspect.signature(run).return_annotation is DataFrame:
            sub.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
            sub.add_argument(
                "--rows", type=int, default=100, help="rows to print otherwise"
            )
        return sub

    tables = ("general_activity", "active_users")
    period = ("start", "end")

    daily = command(_daily, "input_file", *tables)
    daily.add_argument(
        "--plain", action="store_true", help="create tables that only take appends"
    )

    command(_adopt, "activity_from", "users_from", *tables)
    command(_land, "source", "raw_root")

    backfill = command(_backfill, *period, *tables)
    backfill.add_argument(
        "--progress", help="folder that records what a connector was given"
    )
    backfill.add_argument(
        "--dates_per_group",
        type=int,
        default=DATES_PER_GROUP,
        help="dates to commit at once",
    )
    reload = command(_reload, *tables)
    reload.add_argument(
        "dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    for load in daily, backfill:
        load.add_argument(
            "--connector", help="append through this Spark data source instead"
        )
    for load in backfill, reload:
        load.add_argument(
            "--source", help="folder of hourly or daily archives to land first"
        )
        raw = load.add_mutually_exclusive_group(required=True)
        raw.add_argument("--raw_root", help=_REQUIRED_ARGUMENTS["raw_root"][1])
        raw.add_argument(
            "--lake", help="root of daily objects, YYYY/YYYY-MM/YYYY-MM-DD.json.gz"
        )

    command(_validate, "source", "target")

    ingest = command(_ingest, "source", *tables, "checkpoint")
    ingest.add_argument(
        "--every", help='keep running, with an interval such as "5 minutes"'
    )
    ingest.add_argument(
        "--files_per_batch", type=int, help="load at most so many files at once"
    )

    report = command(_report, "general_activity", *period)
    report.add_argument("--top", type=int, default=1, help="ranks to return")
    report.add_argument("--types", nargs="+", help="event types to count")

    command(_gaps, "general_activity", *period)
    command(_reconcile, *tables).add_argument(
        "--repair",
        action="store_true",
        help="first recount the days whose events are sound",
    )
    command(_compact, *tables).add_argument(
        "--rows_per_file",
        type=int,
        default=COMPACT_ROWS_PER_FILE,
        help="most rows in a file",
    )
    command(_sql, "general_activity").add_argument("text", help="the query")

    names = sorted(get_all_queries())
    query = command(_query, "data_dir")
    query.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    return parser
