"""Run NumPy code over a DataFrame in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailgauge.llm.support.arrays import run_bounds

Batches = Iterator[pa.RecordBatch]
Columns = Sequence

_ROW_OVERHEAD_BYTES = 64
_SUM_CHUNK_SIZE = 1024


def map_tasks(
    rows: DataFrame, task: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``task`` on the batches of each partition. It must yield the columns of ``schema`` as lists or arrays."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in task(batch for batch in batches if batch.num_rows):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def slice_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Slice batches so that ``column`` holds at most ``max_bytes`` plus one row. Rows are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // max_bytes)):
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    column: str = "text",
    max_bytes: int = 2**20,
) -> DataFrame:
    """Apply ``func`` to batch slices that each hold about ``max_bytes`` of ``column``."""
    return map_tasks(
        rows,
        lambda batches: map(func, slice_batches(batches, column, max_bytes)),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer ``key`` and stream each group through ``func`` without loading it fully into memory."""

    def split_by_key(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in pairwise(run_bounds(batch[key].to_numpy())):
                yield batch.slice(start, end - start)

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for _, group in groupby(
            split_by_key(batches), key=lambda batch: batch[key][0].as_py()
        ):
            yield from func(group)

    return map_tasks(
        rows.repartition(key).sortWithinPartitions(key, *order_by),
        process_groups,
        schema,
    )


def sum_over_tasks(
    rows: DataFrame, task: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the arrays that ``task`` returns across all partitions. Only the total is collected to the driver."""

    def emit_chunks(batches: Batches) -> Iterator[Columns]:
        flat = task(batches).astype(np.float64).ravel()
        starts = range(0, len(flat), _SUM_CHUNK_SIZE)
        yield list(starts), [
            flat[start : start + _SUM_CHUNK_SIZE].tobytes() for start in starts
        ]

    def sum_chunks(batches: Batches) -> Iterator[Columns]:
        total = 0.0
        for batch in batches:
            total = sum(map(np.frombuffer, batch["values"].to_pylist()), total)
        yield batch["start"][:1], [total.tobytes()]

    schema = "start long, values binary"
    result = np.zeros(shape)
    for start, values in map_groups(
        map_tasks(rows, emit_chunks, schema), "start", sum_chunks, schema
    ).collect():
        result.ravel()[start : start + _SUM_CHUNK_SIZE] = np.frombuffer(values)
    return result
