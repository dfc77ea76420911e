"""Near-duplicate detection using a chosen-path similarity join on word shingle sets.

Documents with identical shingle sets are deduplicated first. Chosen-path trees then cluster the rest into candidate
groups, and the edges within each group are verified against the full shingle sets.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import Ragged
from riskloom.llm.chosen_path import ChosenPathForest, find_candidate_edges
from riskloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_spanning_edges,
)
from riskloom.llm.shingles import (
    SIGNATURE_LENGTH,
    compute_intersection_sizes,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from riskloom.llm.spans import select_texts_with_id, text_variant
from riskloom.llm.tables import repartition_if_small, stored, materialize_and_cleanup
from riskloom.llm.tasks import (
    Batches,
    Columns,
    split_batches_by_bytes,
    map_batches,
    align_batches_to_groups,
)
from riskloom.llm.tiles import iter_tiles, build_cross_join_tiles

WORDS_PER_SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.98

# Approximate number of shingles on each side of an exact comparison. Each document counts as at least MIN_WEIGHT.
BLOCK_SHINGLES = 1 << 19
MIN_WEIGHT = 1 << 10


def find_near_duplicate_groups(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``doc_id``.

    Two documents share an edge if the Jaccard similarity of their full-text shingle sets is at least ``threshold``
    (0.5 to 1); there are no false-positive edges. ``recall`` is the minimum probability of finding an edge; see
    ``ChosenPathForest.for_recall``. Null, empty and blank texts have no shingles and never match. Rows with the same
    id are treated as one document, using the text with the largest hash. Rows with a null id and all other columns
    are ignored, and empty input produces empty output.
    """
    if not 0.5 <= threshold <= 1 or words_per_shingle < 1:
        raise ValueError(
            "the threshold must be from 0.5 to 1, and a shingle needs a word"
        )
    signatures = stored(_compute_doc_signatures(docs, words_per_shingle))
    first_doc = min_by(struct("doc_id", "variant", "signature"), "doc_id").alias(
        "first"
    )
    unique_docs = stored(
        signatures.where("n_shingles > 0")
        .groupBy("digest")
        .agg(first_doc)
        .select("digest", "first.*")
    )

    forest = ChosenPathForest.for_recall(unique_docs.count(), threshold, recall)
    candidate_groups = connected_components(
        find_candidate_edges(unique_docs.select("doc_id", "signature"), forest)
    )
    members = unique_docs.select("doc_id", "variant").join(
        candidate_groups.toDF("doc_id", "group").hint("merge"), "doc_id"
    )
    components = _verify_components(
        stored(_build_shingle_sets(docs, members, words_per_shingle)), threshold
    )

    labels = unique_docs.join(
        components.toDF("doc_id", "component").hint("merge"), "doc_id", "left"
    )
    labels = stored(
        labels.select("digest", coalesce("component", "doc_id").alias("component"))
    )
    labelled = signatures.join(labels.hint("merge"), "digest", "left")
    result = labelled.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", col("doc_id") == col("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = WORDS_PER_SHINGLE,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest ``doc_id`` in each group. Rows with a null id are all kept."""
    representatives = materialize_and_cleanup(
        lambda: find_near_duplicate_groups(
            docs, words_per_shingle, threshold, recall
        ).where("kept")
    )
    rows = docs.select("doc_id", text_variant(), struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("variant"))
    )
    ranked = rows.join(representatives.hint("merge"), "doc_id", "left_semi").withColumn(
        "position", row_number
    )
    return (
        ranked.where("position = 1")
        .select("row.*")
        .unionByName(docs.where("doc_id IS NULL"))
    )


def _compute_doc_signatures(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    def compute_signatures(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], words_per_shingle)
            signatures = Ragged.of_lengths(
                compute_minhash_signatures(shingle_sets).ravel(),
                np.full(len(shingle_sets), SIGNATURE_LENGTH),
            )
            digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            yield batch["doc_id"], batch[
                "variant"
            ], shingle_sets.lengths, digests, signatures.to_binary()

    schema = (
        "doc_id long, variant int, n_shingles long, digest binary, signature binary"
    )
    rows = map_batches(
        select_texts_with_id(repartition_if_small(docs)), compute_signatures, schema
    )
    selected_variant = max_by(struct(*rows.columns[1:]), "variant").alias("chosen")
    return rows.groupBy("doc_id").agg(selected_variant).select("doc_id", "chosen.*")


def _build_shingle_sets(
    docs: DataFrame, members: DataFrame, words_per_shingle: int
) -> DataFrame:
    def compute_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = compute_shingle_sets(batch["text"], words_per_shingle)
            yield batch["group"], batch[
                "doc_id"
            ], shingle_sets.lengths, shingle_sets.to_binary()

    texts = select_texts_with_id(docs).join(
        members.hint("shuffle_hash"), ["doc_id", "variant"]
    )
    unique_texts = texts.dropDuplicates(["doc_id", "variant"])
    shingle_sets = map_batches(
        unique_texts,
        compute_shingles,
        "group long, id long, weight long, shingles binary",
    )
    return shingle_sets.withColumn("weight", greatest("weight", lit(MIN_WEIGHT)))


def _verify_components(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the exact connected components within each candidate group, without comparing all pairs.

    A large group is hash-partitioned into blocks twice, with different salts, which connects most of a cluster of
    near-duplicates in linear time. A remaining edge only matters if it has an endpoint outside the group's largest
    component, so only documents outside that component are then compared with the entire group.
    """
    threshold_ratio = Fraction(str(threshold)).limit_denominator(1_000_000)

    def find_edges(
        ids: np.ndarray, shingles: Ragged, left: np.ndarray, right: np.ndarray
    ) -> Columns:
        left_sets = shingles.take(left)
        right_sets = shingles.take(right)
        intersection = compute_intersection_sizes(left_sets, right_sets)
        union = left_sets.lengths[:, None] + right_sets.lengths - intersection
        rows, columns = np.nonzero(
            threshold_ratio.denominator * intersection
            >= threshold_ratio.numerator * union
        )
        return compute_spanning_edges(ids[left[rows]], ids[right[columns]])

    def find_block_edges(batches: Batches) -> Iterator[Columns]:
        for batch, starts, sizes in align_batches_to_groups(
            batches, ["group", "block"]
        ):
            ids, shingles = batch["id"].to_numpy(), Ragged.of_binary(
                batch["shingles"], "<u8"
            )
            blocks = (
                np.arange(start, start + size) for start, size in zip(starts, sizes)
            )
            yield np.hstack([find_edges(ids, shingles, rows, rows) for rows in blocks])

    def find_tile_edges(batches: Batches) -> Iterator[Columns]:
        for tile in iter_tiles(batches):
            is_left = tile["is_left"].to_numpy(zero_copy_only=False)
            shingles = Ragged.of_binary(tile["shingles"], "<u8")
            yield find_edges(
                tile["id"].to_numpy(),
                shingles,
                np.flatnonzero(is_left),
                np.flatnonzero(~is_left),
            )

    block_counts = shingle_sets.groupBy("group").agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("blocks")
    )
    large_groups = stored(block_counts.where("blocks > 1"))
    block_ids = [
        pmod(xxhash64("id", lit(salt)), "blocks") + salt * col("blocks")
        for salt in (0, 1)
    ]
    assigned = shingle_sets.join(large_groups, "group", "left").withColumn(
        "block", explode(array_distinct(array(*block_ids)))
    )
    blocks = (
        assigned.fillna(0, ["block"])
        .repartition("group", "block")
        .sortWithinPartitions("group", "block")
    )
    components = connected_components(
        map_batches(blocks, find_block_edges, EDGE_SCHEMA)
    )
    if large_groups.isEmpty():
        return components

    large_group_docs = shingle_sets.join(large_groups, "group", "left_semi")
    labelled = large_group_docs.select("group", "id").join(
        components.toDF("id", "component"), "id", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "id"))
    component_sizes = labelled.groupBy("group", "component").count()
    largest_components = stored(
        component_sizes.groupBy("group").agg(
            F.max(struct("count", "component"))["component"].alias("component")
        )
    )
    remaining_docs = large_group_docs.join(
        stored(
            labelled.join(largest_components, "component", "left_anti").select("id")
        ),
        "id",
        "left_semi",
    )
    tiles = build_cross_join_tiles(
        remaining_docs, large_group_docs, col("weight"), BLOCK_SHINGLES
    )
    return connected_components(
        map_batches(tiles, find_tile_edges, EDGE_SCHEMA).union(components)
    )
