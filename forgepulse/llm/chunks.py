"""Running array code over texts in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.llm.ragged import lengths_to_offsets

# Small enough for a chunk's working arrays to stay in the processor's cache.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 512


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows. A text that is longer than a chunk makes a chunk of its own."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            fitting = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            count = min(max(fitting, 1), max_rows)
            yield batch.slice(start, count)
            start += count


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    column: str = "text",
) -> DataFrame:
    """Apply a function from a chunk of rows to a mapping of output columns."""
    columns = StructType.fromDDL(schema)
    arrow_columns = to_arrow_schema(columns)

    def apply(batches):
        for chunk in iter_chunks(batches, column):
            yield pa.record_batch(function(chunk), schema=arrow_columns)

    return rows.mapInArrow(apply, columns)
