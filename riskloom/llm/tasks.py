"""Helpers for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.arrays import slice_by_weight, find_runs
from riskloom.storage.shipping import settle_worker, ship_library

type Batches = Iterable[pa.RecordBatch]
type Columns = Sequence[pa.Array | np.ndarray | list]

# Limit the text a task processes at once so that the derived arrays fit in the CPU cache.
MAX_SLICE_BYTES = 256 << 10

# Spark defaults to 64 MB, and a worker holds several copies of each batch during input and output.
ARROW_BATCH_LIMIT_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and apply ``ARROW_BATCH_LIMIT_CONF`` unless the session already sets it."""
    ship_library(spark)
    if spark.conf.get(ARROW_BATCH_LIMIT_CONF[0], None) is None:
        spark.conf.set(*ARROW_BATCH_LIMIT_CONF)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        settle_worker()
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in func(batches)
            if len(columns[0])
        )

    return df.mapInArrow(map_partition, spark_schema)


def add_columns(
    df: DataFrame, source: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the ``schema`` columns by applying ``func`` to slices of the non-null text column ``source``."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = slice_by_weight(pc.binary_length(texts).to_numpy(), MAX_SLICE_BYTES)
        return pa.concat_batches(
            [_to_record_batch(func(texts[chunk]), arrow_schema) for chunk in chunks]
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call into every filter on its result.
    result_struct = arrow_udf(compute_columns, spark_schema).asNondeterministic()(
        source
    )
    temp_column = get_temp_column_name(df)
    output_columns = {name: col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, result_struct)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` bytes in ``column``. An oversized row gets its own slice."""
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[chunk]


def align_batches_to_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rechunk batches sorted by integer ``keys`` at group boundaries, yielding each with its group starts and sizes."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        starts, sizes = find_runs(*(pending[key].to_numpy() for key in keys))
        if len(starts) > 1:
            yield pending[: starts[-1]], starts[:-1], sizes[:-1]
            pending = pending[starts[-1] :]
    if pending is not None and len(pending):
        yield pending, np.array([0]), np.array([len(pending)])


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
