"""Tasks that fail partway through are retried without losing or duplicating rows."""

import gzip

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from forgepulse.plans.backfill import create_scratch_loader
from forgepulse.scratch import Snapshot
from forgepulse.sources import gzip_tasks
from forgepulse.sources.archives import read_all_files
from tests.builders import april, hourly, line
from tests.comparing import assert_rows_equal, collect_rows


def fail_first_task_attempt(df):
    """Return the same rows, failing each task's first attempt after it emits its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_snapshot_metrics_count_each_row_once_on_retry(spark):
    snapshot = Snapshot(
        fail_first_task_attempt(spark.range(50_000, numPartitions=2)),
        total=F.count("*"),
    )
    assert snapshot.measures["total"] == snapshot.rows.count() == 50_000


def test_load_writes_each_event_once_on_retry(spark):
    lines_df = fail_first_task_attempt(
        hourly(spark, {"2022-04-01-12": [line()] * 40}).repartition(2)
    )
    loader = create_scratch_loader(spark)
    loader.raw.land(lines_df)
    loader.warehouse.append(lines_df)
    assert loader.raw.lines().count() == 40
    assert_rows_equal(loader.warehouse.tally("archive_date"), [(april(1), 40, 1, 40)])


def test_partially_written_archive_is_not_visible_to_readers(spark, tmp_path):
    member_batch = pa.record_batch(
        {"name": ["2022-04-01-0.json.gz"], "member": [gzip.compress(b"a\n")]}
    )

    def yield_then_fail():
        yield member_batch
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(gzip_tasks.write_members(tmp_path.as_uri(), yield_then_fail()))
    assert read_all_files(spark, str(tmp_path)).isEmpty()

    list(
        gzip_tasks.write_members(tmp_path.as_uri(), iter([member_batch, member_batch]))
    )
    assert collect_rows(read_all_files(spark, str(tmp_path)), "line") == [
        ("a",),
        ("a",),
    ]
