"""Random-access storage for a tokenized corpus, compressed per shard with Re-Pair.

The directory contains two Parquet tables:

- ``shards``: one row per shard, sorted by ``doc_id`` within and across files. ``part`` is the file's partition id and
  ``offset`` is the shard's token offset in that file. ``doc_ids`` and ``doc_tokens`` hold its document ids and token
  counts. The other columns are the fields of its ``Grammar``; each array is stored as the four byte planes of its
  uint32 values, least significant first.
- ``parts``: one row per file, with its global token offset (``part_start``) and token count (``part_tokens``). It is
  written last, so a directory without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from riskloom.llm.arrays import Ragged
from riskloom.llm.grammar import Grammar, compress
from riskloom.llm.tables import text_bytes
from riskloom.llm.tasks import Batches, Columns, split_batches_by_bytes, map_batches
from riskloom.llm.tokens import Vocabulary

SHARD_TOKENS = 1 << 18

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, terminals long, "
    "left binary, right binary, lengths binary, sequence binary"
)
_PARTITION_SCHEMA = "part int, part_start long, part_tokens long"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, vocabulary: Vocabulary, path: str, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Tokenize ``text`` and write the documents, sorted by ``doc_id``, to a new directory at ``path``.

    Each shard is filled with whole documents until it reaches ``shard_tokens`` tokens, so a very long text produces a
    larger shard. Null and empty texts encode to just the EOS token. Every row is a document: ties on ``doc_id`` are
    broken by text bytes, and null ids sort first. Other columns are ignored, and an empty input writes no shards.
    """

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        offset = 0
        for shard in _encode_shards(batches, vocabulary, shard_tokens):
            ids = Ragged.of_binary(shard["ids"], "<u4")
            grammar = compress(ids.values)
            header = (
                shard["part"][0].as_py(),
                offset,
                len(ids.values),
                shard["doc_id"].to_pylist(),
                ids.lengths,
            )
            arrays = (
                _to_byte_planes(getattr(grammar, name)) for name in _GRAMMAR_ARRAYS
            )
            yield [[value] for value in (*header, grammar.terminals, *arrays)]
            offset += len(ids.values)

    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_bytes())
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards = map_batches(
        sorted_texts.withColumn("part", spark_partition_id()),
        encode_partition,
        _SHARD_SCHEMA,
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    # Safe to collect: there is one row per shuffle partition, regardless of corpus size.
    written_shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    totals = (
        written_shards.groupBy("part")
        .agg(F.sum("n_tokens").alias("part_tokens"))
        .toArrow()
        .sort_by("part")
    )
    sizes = totals["part_tokens"].to_numpy()
    partitions = totals.add_column(
        1, "part_start", pa.array(np.cumsum(sizes) - sizes, pa.int64())
    )
    spark.createDataFrame(partitions, _PARTITION_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``
    (token ids as little-endian uint32)."""

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for shard, grammar in _iter_grammars(batches):
            ids = Ragged.of_lengths(grammar.expand(), shard["doc_tokens"])
            yield shard["doc_ids"], shard["start"] + ids.offsets[
                :-1
            ], ids.lengths, ids.to_binary()

    return map_batches(
        _read_shards_with_offsets(spark, path),
        decode_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the token ids at offsets ``[start, end)``, as one ``start, ids`` row per overlapping shard.

    Shards are located using only their offsets. Only the matching row groups are then read, and only the symbols
    covering the range are expanded. An empty or out-of-bounds range returns no rows.
    """

    def decode_partition(batches: Batches) -> Iterator[Columns]:
        for shard, grammar in _iter_grammars(batches):
            slice_start = max(start, shard["start"])
            yield [slice_start], [
                grammar.expand(
                    slice_start - shard["start"], end - shard["start"]
                ).tobytes()
            ]

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(end)
    )
    shards = _read_shards_with_offsets(spark, path)
    shard_key = struct("part", "offset")
    min_key, max_key = (
        shards.where(overlaps).agg(F.min(shard_key), F.max(shard_key)).first()
    )
    matching_shards = shards.where(
        _build_range_filter(min_key, max_key) if min_key else lit(False)
    )
    return map_batches(matching_shards, decode_partition, "start long, ids binary")


def _build_range_filter(min_key: Row, max_key: Row) -> Column:
    """Build a filter comparing stored columns with literals, so Parquet predicate pushdown can skip row groups."""
    part, offset = col("part"), col("offset")
    lower_bound = (part > min_key.part) | (
        (part == min_key.part) & (offset >= min_key.offset)
    )
    upper_bound = (part < max_key.part) | (
        (part == max_key.part) & (offset <= max_key.offset)
    )
    return lower_bound & upper_bound


def _encode_shards(
    batches: Batches, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    pending, remaining_tokens = [], shard_tokens
    for batch in split_batches_by_bytes(batches, "text"):
        ids = vocabulary.encode(batch["text"])
        encoded = batch.select(["doc_id", "part"]).append_column("ids", ids.to_binary())
        ends = ids.offsets[1:]
        while len(ends) and ends[-1] >= remaining_tokens:
            num_docs = int(np.searchsorted(ends, remaining_tokens)) + 1
            yield pa.concat_batches([*pending, encoded[:num_docs]])
            pending = []
            remaining_tokens = shard_tokens
            encoded = encoded[num_docs:]
            ends = ends[num_docs:] - ends[num_docs - 1]
        if len(ends):
            pending.append(encoded)
            remaining_tokens -= ends[-1]
    if pending:
        yield pa.concat_batches(pending)


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    partitions = spark.read.schema(_PARTITION_SCHEMA).parquet(f"{path}/parts")
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .parquet(f"{path}/shards")
        .join(broadcast(partitions), "part")
    )
    return shards.withColumn("start", col("part_start") + col("offset"))


def _iter_grammars(batches: Batches) -> Iterator[tuple[dict, Grammar]]:
    for batch in split_batches_by_bytes(batches, "sequence"):
        for shard in batch.to_pylist():
            yield shard, Grammar(
                shard["terminals"],
                *(_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS),
            )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.copy().tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return (
        np.column_stack(np.frombuffer(planes, np.uint8).reshape(4, -1))
        .view("<u4")
        .ravel()
    )
