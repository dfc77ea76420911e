"""Tests that sequence packing places every token exactly once in a near-minimal number of sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import jobs
from riskloom.llm.cutting_stock import find_best_patterns, solve_cutting_stock
from riskloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.comparing import records, create_table
from tests.llm.brute_force import pack_ids, token_ids
from tests.llm.made_up import generate_text, read_rows


def build_demand(capacity: int, counts: dict[int, int]) -> np.ndarray:
    return np.array([counts.get(size, 0) for size in range(1, capacity + 1)])


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**9]), min_size=1, max_size=24)
)
def test_plan_meets_demand_exactly_within_capacity(demand):
    plan = solve_cutting_stock(np.array(demand))
    assert (
        sum(
            (pattern * count for pattern, count in plan), np.zeros(len(demand), int)
        ).tolist()
        == demand
    )
    assert all(
        0 < pattern @ np.arange(1, len(demand) + 1) <= len(demand) and count > 0
        for pattern, count in plan
    )


@pytest.mark.parametrize(
    ("counts", "fewest"),
    [
        # Greedy first-fit decreasing would need 1,100 bins here.
        ({51: 600, 27: 600, 26: 600, 23: 1_200}, 900),
        ({45: 97, 36: 610, 31: 395, 14: 211}, 453),
    ],
)
def test_column_generation_reaches_known_optimum(counts, fewest):
    assert (
        sum(count for _, count in solve_cutting_stock(build_demand(100, counts)))
        == fewest
    )


def test_knapsack_matches_brute_force():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.1, 0.27, 0.33, 0.58])
    feasible_patterns = np.array(
        [counts for counts in product(range(8), repeat=4) if counts @ sizes <= 23]
    )
    best_values = [
        (feasible_patterns[feasible_patterns[:, item] > 0] @ prices).max()
        for item in range(4)
    ]
    assert find_best_patterns(sizes, prices, 23) @ prices == pytest.approx(best_values)


def test_job_packs_every_token_once_with_low_padding(spark, corpus_dir):
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in records(jobs.cutting_stock_packing(spark, corpus_dir)):
        by_document[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    total_tokens = 0
    for row in read_rows(corpus_dir, "documents"):
        ids = token_ids(row["text"], *jobs.TRAINING_VOCABULARY)
        pieces = sorted(
            by_document.pop(row["doc_id"]), key=lambda piece: piece["start"]
        )
        assert [*(p["start"] for p in pieces), len(ids)] == list(
            accumulate((p["length"] for p in pieces), initial=0)
        )
        for piece in pieces:
            piece_ids = ids[piece["start"] : piece["start"] + piece["length"]]
            assert (piece["ids_crc32"], piece["doc_tokens"]) == (
                zlib.crc32(pack_ids(piece_ids)),
                len(ids),
            )
        total_tokens += len(ids)
    assert not by_document and sorted(by_sequence) == list(range(len(by_sequence)))
    for pieces in by_sequence.values():
        offsets, lengths = zip(
            *sorted((piece["offset"], piece["length"]) for piece in pieces)
        )
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 2048
        )
    assert total_tokens / (2048 * len(by_sequence)) > 0.985


def test_sequences_include_null_and_duplicate_rows_and_are_padded(
    spark, word_vocabulary
):
    rows = [
        (None, "no id"),
        (1, generate_text(1, 9)),
        (1, generate_text(1, 9)),
        (2, None),
        (3, ""),
    ]
    docs_df = create_table(spark, rows, "doc_id long, text string").selectExpr(
        "*", "1 AS length"
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, word_vocabulary, 12).selectExpr(
            "*", "'x' AS size", "'x' AS offset"
        ),
        12,
    )
    pieces = records(packed_df)
    sequences = {
        row["sequence_id"]: row for row in records(assemble_sequences(packed_df, 9, 12))
    }
    assert sum(p["length"] for p in pieces) == sum(
        len(token_ids(text, *jobs.TRAINING_VOCABULARY)) for _, text in rows
    )
    for piece in pieces:
        assert piece["size"] == "x"
        assert sequences[piece["sequence_id"]]["ids"][4 * piece["offset"] :].startswith(
            piece["ids"]
        )
    for row in sequences.values():
        padding = 0 if row["n_tokens"] in (1, 2, 4, 8) else 12 - row["n_tokens"]
        assert row["ids"][4 * row["n_tokens"] :] == pack_ids([9] * padding)
    assert (
        pack_pieces(tokenize_and_split(docs_df.limit(0), word_vocabulary)).count() == 0
    )


def test_rejects_piece_exceeding_sequence_length(spark):
    with pytest.raises(ValueError, match="from 1 to 2048"):
        pack_pieces(
            create_table(spark, [(1, 0, 2_049)], "doc_id long, start long, length long")
        )
