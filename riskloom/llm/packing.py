"""Pack documents into training sequences with little padding by solving a cutting-stock problem.

Only documents longer than a sequence are split. The packing patterns are computed from the histogram of piece lengths,
which stays small regardless of the number of pieces. Each piece is then assigned to a sequence by its rank within its
length bucket.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    when,
)

from riskloom.llm.arrays import Ragged, split_intervals
from riskloom.llm.cutting_stock import solve_cutting_stock
from riskloom.llm.running import add_shuffled_running_total
from riskloom.llm.tables import repartition_if_small, stored, text_bytes
from riskloom.llm.tasks import (
    Batches,
    Columns,
    split_batches_by_bytes,
    map_batches,
    get_temp_column_name,
)
from riskloom.llm.tokens import Vocabulary
from riskloom.session import collect_summary_records, create_summary_table

SEQUENCE_TOKENS = 2048

# Lengths are rounded up into this many buckets, each of which is a constraint in the linear program.
NUM_LENGTH_BUCKETS = 512


def tokenize_and_split(
    docs: DataFrame, vocabulary: Vocabulary, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each ``text`` in full and split it into full-length sequences plus a remainder.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32). Null and empty texts produce only the end-of-text token. Every row is a separate
    document, even if its id is null or duplicated, and other columns are ignored.
    """

    def encode_and_split(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            ids = vocabulary.encode(batch["text"])
            starts, ends = split_intervals(
                ids.offsets[:-1], ids.offsets[1:], sequence_tokens
            )
            rows = ids.row_at(starts)
            pieces = Ragged.of_lengths(ids.values, ends - starts).to_binary()
            yield batch["doc_id"].take(rows), starts - ids.offsets[
                rows
            ], ends - starts, ids.lengths[rows], pieces

    texts = repartition_if_small(docs).select(col("doc_id").cast("long"), text_bytes())
    return map_batches(
        texts,
        encode_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace ``sequence_id`` (consecutive from 0) and ``offset`` (contiguous from 0 within each sequence).

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_tokens``; other columns are preserved.
    Every row gets a unique position, including duplicates, and empty input produces empty output.
    """
    row_id_col = get_temp_column_name(pieces)
    pieces = stored(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    num_buckets = min(NUM_LENGTH_BUCKETS, sequence_tokens)
    length_bucket = ceil(col("length") * num_buckets / sequence_tokens).alias("size")
    bucketed = pieces.select(
        col(row_id_col).alias("piece"), "doc_id", "start", "length", length_bucket
    )

    demand = np.zeros(num_buckets, np.int64)
    for row in collect_summary_records(bucketed.groupBy("size").count()):
        if row["size"] is None or not 1 <= row["size"] <= num_buckets:
            raise ValueError(
                f"every piece must have from 1 to {sequence_tokens} tokens"
            )
        demand[row["size"] - 1] = row["count"]
    schema = "slot_size long, first_rank long, end_rank long, per_sequence long, first_sequence long"
    slots = broadcast(
        create_summary_table(
            pieces.sparkSession, list(_slots(solve_cutting_stock(demand))), schema
        )
    )

    ranked = add_shuffled_running_total(
        bucketed, ["size"], ["doc_id", "start"], lit(1), int(demand.sum())
    )
    matched = ranked.join(
        slots, expr("size = slot_size AND before >= first_rank AND before < end_rank")
    )
    assigned = matched.withColumn(
        "sequence_id", expr("first_sequence + (before - first_rank) DIV per_sequence")
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("size"), "before")
    offset = (F.sum("length").over(sequence_window) - col("length")).alias("offset")
    placements = assigned.select(col("piece").alias(row_id_col), "sequence_id", offset)
    return pieces.join(placements.hint("shuffle_hash"), row_id_col).drop(row_id_col)


def assemble_sequences(
    packed: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``n_tokens``, the piece ``offsets`` and the token ``ids``.

    The ids are padded to ``sequence_tokens`` unless the token count is a power of two.
    """
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _slots(plan: list[tuple[np.ndarray, int]]) -> Iterator[dict]:
    """Map rank ranges in each length bucket to ranges of sequences. The plan has only a few patterns per bucket."""
    next_rank, next_sequence = {}, 0
    for pattern, num_sequences in plan:
        for bucket in np.flatnonzero(pattern).tolist():
            first_rank = next_rank.get(bucket, 0)
            per_sequence = int(pattern[bucket])
            next_rank[bucket] = first_rank + per_sequence * num_sequences
            rank_range = {"first_rank": first_rank, "end_rank": next_rank[bucket]}
            yield {
                "slot_size": bucket + 1,
                **rank_range,
                "per_sequence": per_sequence,
                "first_sequence": next_sequence,
            }
        next_sequence += num_sequences
