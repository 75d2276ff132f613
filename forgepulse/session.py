"""Helpers for creating a SparkSession and temporarily overriding its configuration.

Jobs do not depend on ``build_session`` for correctness: timestamps are converted to UTC
arithmetically, and each write applies the settings it requires.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SETTINGS = {
    # Display timestamps in the same time zone used to bucket them.
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds classes to its session, and artifact isolation causes redundant recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

# Maps (session, config key) to the original value followed by the active overrides.
_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = Lock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings within the context.

    Contexts may overlap across threads: the original value is restored only when the last exits.
    """

    def apply_latest_value(key: str) -> None:
        values = _overrides[spark, key]
        if values[-1] is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, values[-1])

    def remove_override(key: str, value: str) -> None:
        with _overrides_lock:
            original, *active_values = _overrides[spark, key]
            active_values.reverse()
            active_values.remove(value)
            _overrides[spark, key] = [original, *reversed(active_values)]
            apply_latest_value(key)
            if not active_values:
                del _overrides[spark, key]

    with ExitStack() as cleanup:
        for key, value in settings.items():
            with _overrides_lock:
                _overrides.setdefault((spark, key), [spark.conf.get(key, None)]).append(
                    value
                )
                cleanup.callback(remove_override, key, value)
                apply_latest_value(key)
        yield


def set_active_session(spark: SparkSession) -> None:
    """Set this thread's active session, which Spark needs to resolve registered data sources."""
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent actions concurrently to use cores that would otherwise be idle.

    Waits for all actions to finish, then raises the first exception in submission order, if any.
    """

    def run_action(action: Callable[[], object]) -> None:
        set_active_session(spark)
        action()

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_action), action)
            for action in actions
        ]
    for future in futures:
        future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of metadata rows, using Arrow to avoid starting a Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
