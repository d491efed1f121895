"""Running NumPy and Arrow code in tasks, on chunks of bounded size.

A text is never cut, so a task's memory follows ``CHUNK_BYTES`` or the longest text.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from cabclock.llm.arrays import run_offsets

CHUNK_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray]


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    """A function for tasks that gives columns the names and types of a Spark schema."""
    layout = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.record_batch(list(columns), layout.names).cast(layout)


def map_chunks(
    rows: DataFrame,
    step: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Turn each chunk of ``rows``, which have a ``text``, into any number of rows of ``schema``."""
    to_batch = make_batch_builder(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices([batch["text"]], chunk_bytes):
                yield to_batch(step(batch[chunk]))
        release_memory()

    return rows.mapInArrow(run, schema)


def chunked_udf(step: Callable[..., pa.Array], kind: str) -> Callable[..., Column]:
    """An Arrow UDF of type ``kind`` that hands its columns to ``step`` a chunk at a time."""
    layout = to_arrow_type(DataType.fromDDL(kind))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in _chunk_slices(columns, CHUNK_BYTES):
                yield step(*(column[chunk] for column in columns)).cast(layout)
        release_memory()

    run.__name__ = step.__name__
    return arrow_udf(run, kind)


def release_memory() -> None:
    """Give back what Arrow and NumPy have freed, which an idle worker would otherwise keep."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _chunk_slices(columns: Sequence[pa.Array], chunk_bytes: int) -> list[slice]:
    def sizes(column: pa.Array) -> np.ndarray:
        measure = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        return measure(column).fill_null(0).to_numpy().astype(np.int64)

    chunk_no = np.cumsum(sum(map(sizes, columns))) // chunk_bytes
    return [
        slice(start, end) for start, end in pairwise(run_offsets(chunk_no).tolist())
    ]
