"""Shared operator helpers for materialisation, document enrichment and Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.runtime.scratch import materialize
from forecourt.runtime.session import override_conf

OutputColumnsFn = Callable[[Column], dict[str, Column]]

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_BATCH_SIZE = 128


def store(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame to shared storage and let Spark clean up upstream shuffle files."""
    with override_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count to prevent AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def sample_by_hash(rows: DataFrame, key: Column, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows by hashing ``key``, independently of partitioning."""
    row_count = rows.count()
    return rows.where(F.pmod(F.xxhash64(key), F.lit(max(row_count, 1))) < sample_size)


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, value: Column, outputs_fn: OutputColumnsFn
) -> DataFrame:
    """Add the columns from ``outputs_fn(value)``, evaluating the expensive ``value`` once per row.

    The value is wrapped in ``explode`` as an optimizer barrier. Otherwise a filter on the outputs
    would be pushed below the projection and duplicate the whole expression.
    """
    value_col = get_unused_column_name(docs, "value")
    computed_df = docs.withColumn(value_col, F.explode(F.array(value)))
    return computed_df.withColumns(outputs_fn(F.col(value_col))).drop(value_col)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for data that grows with the corpus, for the same plan at any scale.

    Spark estimates size from the files on disk, which are many times smaller than the data in
    memory.
    """
    return df.hint("merge")


def join_document_facts(
    docs: DataFrame,
    key: Column,
    facts_df: DataFrame,
    outputs_fn: OutputColumnsFn,
    through: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Left join ``facts_df`` to the documents and add the columns from ``outputs_fn(fact)``.

    ``facts_df`` must have at most one row per join ``key``. ``fact`` is the matching row as a
    struct, or null if there is no match. If ``through`` is given, ``through(fact)`` is evaluated
    once and passed to ``outputs_fn`` instead. Spark broadcasts ``facts_df`` if it is small.
    """
    fact_col = get_unused_column_name(docs, "fact")
    key_col = get_unused_column_name(docs, "key")
    fact = F.col(fact_col)
    fact_structs_df = facts_df.select(F.struct("*").alias(fact_col))
    joined_df = docs.withColumn(key_col, key).join(
        fact_structs_df, F.col(key_col) == fact["key"], "left"
    )
    if through:
        joined_df = joined_df.withColumn(fact_col, through(fact))
    return joined_df.withColumns(outputs_fn(fact)).drop(fact_col, key_col)


def make_arrow_udf(row_fn: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as a UDF that transfers data in Arrow batches.

    The UDF is marked nondeterministic only to stop the optimizer from duplicating it into filters.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        result_chunks = [
            pa.array(list(map(row_fn, *chunk)), arrow_type)
            for chunk in _iter_list_batches(columns)
        ]
        return pa.chunked_array(result_chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type).asNondeterministic()


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        for chunk in _iter_list_batches(batch.columns):
            yield from zip(*chunk)


def chunk_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Group items into chunks, yielding each once its size reaches or exceeds ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if size:
        yield chunk


def pack_slices(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split an array at ``starts`` into binary values, so each slice is shuffled as one row."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_slices(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Concatenate the binary slices produced by :func:`pack_slices` into one array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _iter_list_batches(columns: Iterable[pa.Array]) -> Iterator[list[list]]:
    """Yield columns as Python lists in small chunks to avoid holding a batch in memory twice."""
    for start in range(0, min(map(len, columns)), _ROW_BATCH_SIZE):
        yield [column.slice(start, _ROW_BATCH_SIZE).to_pylist() for column in columns]
