"""Candidate generation for similarity joins, using Chosen Path trees over MinHash signatures.

Each tree node samples a few signature positions at random. For each position, it routes every document to the child
that corresponds to the document's token at that position. With an average branching factor of ``1 / threshold``, two
documents at the similarity threshold share one path in expectation at any depth, while less similar documents quickly
diverge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    explode,
    lit,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import Ragged, slice_by_weight, concat_ranges, splitmix64
from riskloom.llm.components import EDGE_SCHEMA, compute_spanning_edges
from riskloom.llm.shingles import SIGNATURE_LENGTH
from riskloom.llm.tables import stored
from riskloom.llm.tasks import Batches, Columns, map_batches, align_batches_to_groups
from riskloom.operators.frames import union_all

LEAF_DOCUMENTS = 128
MAX_TREES = 1_000

# Assumed maximum fraction of matching tokens between unrelated documents. Determines the number of levels per pass.
_BACKGROUND_SIMILARITY = 1 / 8
# Signatures count as similar down to this many standard deviations below the threshold.
_TOLERANCE = 4
_PATH_BATCH_SIZE = 1 << 16
_PAIR_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest of ``trees`` independent trees, traversed ``stride`` levels per distributed pass. Two signatures are
    considered similar if at least ``min_agreement`` of their tokens match."""

    threshold: float
    documents: int
    trees: int
    stride: int
    min_agreement: int
    seed: int

    @classmethod
    def for_recall(
        cls, documents: int, threshold: float, recall: float, seed: int = 0
    ) -> Self:
        """Build the smallest forest that finds a pair at the threshold with probability ``recall``, even if the pair
        must share a path down to the maximum depth. Most pairs are resolved in one pass, with much higher recall.
        """
        std_dev = math.sqrt(threshold * (1 - threshold) / SIGNATURE_LENGTH)
        min_agreement = min(
            int(SIGNATURE_LENGTH * (threshold - _TOLERANCE * std_dev)),
            SIGNATURE_LENGTH - 1,
        )
        stride = max(2, math.ceil(math.log(documents + 1, 1 / _BACKGROUND_SIMILARITY)))
        single_tree = cls(threshold, documents, 1, stride, min_agreement, seed)
        max_passes = max(
            1,
            math.ceil(
                math.log(
                    max(documents, 1) / LEAF_DOCUMENTS, 1 / single_tree.dense_share
                )
            ),
        )
        valid_tree_counts = (
            n
            for n in range(1, MAX_TREES + 1)
            if single_tree.recall(threshold, n, max_passes * stride) >= recall
        )
        if (num_trees := next(valid_tree_counts, None)) is None:
            raise ValueError(f"{MAX_TREES} trees don't reach a recall of {recall}")
        return cls(threshold, documents, num_trees, stride, min_agreement, seed)

    @property
    def dense_share(self) -> float:
        """The fraction of its ancestor's documents a large node must retain over a pass to count as near-duplicates."""
        return (self.min_agreement / SIGNATURE_LENGTH) ** self.stride

    def recall(self, similarity: float, num_trees: int, depth: int) -> float:
        """Return the probability that two sets have similar signatures and share a node at ``depth`` in any tree."""
        match_counts = np.arange(self.min_agreement, SIGNATURE_LENGTH + 1)
        binomial_coefficients = np.array(
            [float(math.comb(SIGNATURE_LENGTH, count)) for count in match_counts]
        )
        match_probs = (
            binomial_coefficients
            * similarity**match_counts
            * (1 - similarity) ** (SIGNATURE_LENGTH - match_counts)
        )
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        collision_probs = np.ones(len(match_counts))
        for _ in range(depth):
            miss_probs = 1 - collision_probs * match_counts / SIGNATURE_LENGTH
            collision_probs = 1 - miss_probs**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_probs
            )
        return float(match_probs @ (1 - (1 - collision_probs) ** num_trees))

    def descend(
        self, tokens: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route the signatures ``tokens[rows]`` down ``stride`` levels, starting from ``nodes``.

        Return the input index and the end node of each resulting path.
        """
        source_indices = np.arange(len(nodes))
        for _ in range(self.stride):
            branch_counts = (1 / self.threshold + (nodes >> 11) * 2.0**-53).astype(
                np.int64
            )
            source_indices = np.repeat(source_indices, branch_counts)
            branch_hashes = splitmix64(
                np.repeat(nodes, branch_counts)
                + concat_ranges(np.zeros_like(branch_counts), branch_counts).view(
                    np.uint64
                )
            )
            positions = rows.take(source_indices) * SIGNATURE_LENGTH + (
                branch_hashes % SIGNATURE_LENGTH
            ).view(np.int64)
            nodes = splitmix64(branch_hashes + tokens.ravel().take(positions))
        return source_indices, nodes


def find_candidate_edges(
    signatures_df: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Return edges (``node, other``) between potentially similar documents in ``signatures_df`` (``doc_id, signature``).

    After each pass, single-document nodes are dropped. Small nodes become leaves, whose signatures are compared
    pairwise. Large nodes that have stopped shrinking contain near-duplicates, so all their documents are connected.
    The remaining large nodes continue to the next pass, each time retaining less than ``dense_share`` of their
    documents. A node emits at most one edge per document rather than all pairs.
    """

    def expand_frontier(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            path_counts = batch["paths"].value_lengths().to_numpy()
            for row_slice in slice_by_weight(path_counts, _PATH_BATCH_SIZE):
                nodes, sizes = (
                    field.to_numpy()
                    for field in batch["paths"][row_slice].flatten().flatten()
                )
                rows = np.repeat(
                    np.arange(row_slice.start, row_slice.stop), path_counts[row_slice]
                )
                source_indices, end_nodes = forest.descend(
                    _decode_signatures(batch), rows, nodes.view(np.uint64)
                )
                yield end_nodes.view(np.int64), batch["doc_id"].to_numpy().take(
                    rows.take(source_indices)
                ), sizes.take(source_indices)

    roots = splitmix64(
        splitmix64(np.array([forest.seed])) + np.arange(forest.trees, dtype=np.uint64)
    ).view(np.int64)
    root_size = lit(forest.documents).cast("long").alias("size")
    root_paths = (
        struct(lit(root).cast("long").alias("node"), root_size)
        for root in roots.tolist()
    )
    frontier_df = signatures_df.withColumn("paths", array(*root_paths))
    is_large = col("size") > LEAF_DOCUMENTS
    is_dense = col("size") >= forest.dense_share * col("ancestor_size")
    pass_dfs = []
    while frontier_df is not None:
        members_df = map_batches(
            frontier_df, expand_frontier, "node long, doc_id long, ancestor_size long"
        )
        node_stats_df = members_df.groupBy("node").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
        pass_dfs.append(
            stored(
                members_df.join(
                    stored(node_stats_df.where("size > 1")).hint("shuffle_hash"), "node"
                )
            )
        )
        active_df = pass_dfs[-1].where(is_large & ~is_dense)
        doc_paths_df = active_df.groupBy("doc_id").agg(
            collect_list(struct("node", "size")).alias("paths")
        )
        frontier_df = (
            None
            if active_df.isEmpty()
            else signatures_df.join(doc_paths_df.hint("shuffle_hash"), "doc_id")
        )

    all_members_df = union_all(pass_dfs)
    dense_edges_df = all_members_df.where(is_large & is_dense).select(
        col("doc_id").alias("node"), col("first").alias("other")
    )
    return dense_edges_df.unionByName(
        _find_similar_in_leaves(
            all_members_df.where(~is_large), signatures_df, forest.min_agreement
        )
    )


def _find_similar_in_leaves(
    members_df: DataFrame, signatures_df: DataFrame, min_agreement: int
) -> DataFrame:
    def compare_signatures(batches: Batches) -> Iterator[Columns]:
        for batch, starts, sizes in align_batches_to_groups(batches, ["leaf"]):
            tokens = _decode_signatures(batch)
            doc_ids = batch["doc_id"].to_numpy()
            rows = np.arange(len(batch))
            pair_counts = np.repeat(starts + sizes, sizes) - rows - 1
            similar_pairs = []
            for row_slice in slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
                pairs = np.stack(
                    (
                        np.repeat(rows[row_slice], pair_counts[row_slice]),
                        concat_ranges(rows[row_slice] + 1, pair_counts[row_slice]),
                    )
                )
                token_matches = tokens.take(pairs[0], axis=0) == tokens.take(
                    pairs[1], axis=0
                )
                similar_pairs.append(
                    pairs[
                        :,
                        np.bitwise_count(token_matches.view(np.uint64)).sum(axis=1)
                        >= min_agreement,
                    ]
                )
            yield compute_spanning_edges(*doc_ids[np.hstack(similar_pairs)])

    # Near-duplicates share many leaves, so deduplicate the leaves to compare each set of documents only once.
    leaves_df = (
        members_df.groupBy("node")
        .agg(array_sort(collect_list("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    leaf_members_df = leaves_df.select(
        xxhash64("ids").alias("leaf"), explode("ids").alias("doc_id")
    )
    leaf_signatures_df = (
        leaf_members_df.join(signatures_df.hint("merge"), "doc_id")
        .repartition("leaf")
        .sortWithinPartitions("leaf")
    )
    return map_batches(leaf_signatures_df, compare_signatures, EDGE_SCHEMA)


def _decode_signatures(batch: pa.RecordBatch) -> np.ndarray:
    return Ragged.of_binary(batch["signature"]).values.reshape(-1, SIGNATURE_LENGTH)
