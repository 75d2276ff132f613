"""Distributed summation of fixed-size matrices over a DataFrame."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_fn`` over all record batches of ``df``, returning zeros if there are none.

    Each partition computes a partial sum, which Spark then aggregates element-wise. Only the
    total is collected to the driver, regardless of the number of partitions.
    """

    def sum_partition(batches):
        total = sum(map(batch_fn, batches), np.zeros(shape)).ravel()
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch({"cell": nonzero_idx, "value": total[nonzero_idx]})

    partial_sums = df.mapInArrow(sum_partition, "cell long, value double")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
