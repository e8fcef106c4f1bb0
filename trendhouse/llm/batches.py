"""Run Python code over the texts of a table in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows and text bytes that a batch holds at most; a longer text is a batch of its own.
BATCH_ROWS = 2000
BATCH_BYTES = 4 << 20


def small_batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive ones that keep to the limits."""
    start = 0
    while start < batch.num_rows:
        count = min(BATCH_ROWS, batch.num_rows - start)
        while count > 1 and \
                _text_bytes(batch.slice(start, count)) > BATCH_BYTES:
            count //= 2
        yield batch.slice(start, count)
        start += count


def _text_bytes(batch: pa.RecordBatch) -> int:
    return sum(column.nbytes for column in batch.columns)


def map_batches(table: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: StructType | str) -> DataFrame:
    """Apply ``function`` to each small batch of ``table``; batches are independent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in small_batches(batch):
                yield function(small)

    return table.mapInArrow(run, schema)
