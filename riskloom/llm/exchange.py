"""Group large numbers of small fixed-size records by shuffling them as binary blocks instead of individual rows."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame

from riskloom.llm.arrays import Ragged, find_runs
from riskloom.llm.tasks import Batches, Columns, map_batches, align_batches_to_groups
from riskloom.storage.files import is_scan

# Number of records a task buffers before combining and emitting them.
BUFFER_RECORDS = 1 << 19


def shuffle_records(
    df: DataFrame,
    record_dtype: np.dtype,
    num_buckets: int,
    map_fn: Callable[[Batches], Iterable[tuple[np.ndarray, np.ndarray]]],
    reduce_fn: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Hash-partition the records produced by ``map_fn`` into buckets and apply ``reduce_fn`` to each bucket.

    ``map_fn`` converts rows to records, each with a 64-bit hash. Records with equal hashes go to the same bucket, in
    no guaranteed order.
    """

    def serialize_blocks(batches: Batches) -> Iterator[Columns]:
        for records, hashes in map_fn(batches):
            bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
            order = np.argsort(bucket_ids, kind="stable")
            starts, sizes = find_runs(bucket_ids[order])
            record_bytes = (
                records.view(np.uint8)
                .reshape(len(records), record_dtype.itemsize)
                .take(order, axis=0)
            )
            # Transpose into byte planes so the zero bytes of small values form runs that compress well.
            blocks = [
                record_bytes[start : start + size].T.tobytes()
                for start, size in zip(starts, sizes)
            ]
            yield bucket_ids[order[starts]], blocks

    def reduce_buckets(batches: Batches) -> Iterator[Columns]:
        for batch, starts, sizes in align_batches_to_groups(batches, ["bucket"]):
            for start, size in zip(starts, sizes):
                blocks = Ragged.of_binary(batch["block"][start : start + size])
                byte_planes = np.hstack(
                    [block.reshape(record_dtype.itemsize, -1) for block in blocks]
                )
                yield reduce_fn(
                    np.ascontiguousarray(byte_planes.T).view(record_dtype).ravel()
                )

    # Task retries must produce identical output, which may depend on row order. Only a scan has a deterministic order.
    ordered_df = df if is_scan(df) else df.sortWithinPartitions(*df.columns)
    blocks_df = map_batches(ordered_df, serialize_blocks, "bucket long, block binary")
    return map_batches(
        blocks_df.repartition("bucket").sortWithinPartitions("bucket"),
        reduce_buckets,
        schema,
    )


def buffer_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into non-empty arrays of roughly ``BUFFER_RECORDS`` records."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= BUFFER_RECORDS:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)
