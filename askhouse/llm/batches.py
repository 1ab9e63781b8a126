"""Apply NumPy functions to a DataFrame's Arrow batches in slices of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askhouse.llm.arrays import run_bounds
from askhouse.session import add_library_to_worker_path

# Processing a slice uses tens of times its size in memory and is fastest within the CPU cache.
SLICE_BYTES = 1 << 19

Columns = Sequence[np.ndarray | pa.Array | list]
Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of slices, producing any number of rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in _slices(batch, slice_bytes)
        )
        for columns in func(slices):
            yield _as_batch(columns, arrow_schema)
        _release_memory()

    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_slices(df: DataFrame, func: Callable[..., Columns], schema: str) -> DataFrame:
    """Like ``map_batches``, but apply a stateless function to the columns of each slice."""
    return map_batches(
        df, lambda batches: (func(*batch.columns) for batch in batches), schema
    )


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``. Only the inputs leave the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _slices(
                pa.RecordBatch.from_struct_array(batch), slice_bytes
            ):
                yield _as_batch(
                    func(*batch_slice.columns), arrow_schema
                ).to_struct_array()
        _release_memory()

    add_library_to_worker_path(df.sparkSession)
    # Mark the UDF nondeterministic, or the optimizer duplicates it in every filter on its result.
    udf = F.arrow_udf(compute_columns, spark_schema).asNondeterministic()
    input_struct = F.struct(*[column.alias(f"_{i}") for i, column in enumerate(inputs)])
    temp_column = f"added_{uuid4().hex}"
    outputs = {name: F.col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, udf(input_struct))
        .withColumns(outputs)
        .drop(temp_column)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the rows and the group bounds.

    Grouping keys must be non-null integers. The caller must ensure each group fits in memory.
    """

    def process_partition(slices: Batches) -> Iterator[Columns]:
        buffer: list[pa.RecordBatch] = []
        for batch_slice in slices:
            last_group_start = _group_bounds(batch_slice, keys)[-2]
            if last_group_start:
                batch = pa.concat_batches(
                    [*buffer, batch_slice.slice(0, last_group_start)]
                )
                yield func(batch, _group_bounds(batch, keys))
                buffer = []
            buffer.append(batch_slice.slice(last_group_start))
        if buffer:
            batch = pa.concat_batches(buffer)
            yield func(batch, _group_bounds(batch, keys))

    partitioned_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(partitioned_df, process_partition, schema, slice_bytes)


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    return run_bounds(*[batch[key].to_numpy() for key in keys])


def _slices(batch: pa.RecordBatch, slice_bytes: int) -> Batches:
    """Split a batch into consecutive slices that exceed ``slice_bytes`` by at most one row."""
    row_bytes = np.zeros(batch.num_rows, np.int64)
    for column in batch.columns:
        row_bytes += 8
        if pa.types.is_list(column.type):
            row_bytes += 8 * column.value_lengths().fill_null(0).to_numpy().astype(
                np.int64
            )
        elif column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_bounds((np.cumsum(row_bytes) - row_bytes) // slice_bytes)
    ):
        yield batch.slice(start, end - start)


def _as_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _release_memory() -> None:
    """Release unused Arrow pool memory, which Spark's idle workers would otherwise retain."""
    pa.default_memory_pool().release_unused()
