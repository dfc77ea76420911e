"""Tests that the cross-shard search indexes and expands only text that can affect the result."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import anchors, suffix_dedup
from riskloom.llm.arrays import Ragged
from tests.comparing import create_table

ROWS_STRATEGY = st.lists(
    st.tuples(st.integers(0, 3), st.text("a\x00", min_size=12, max_size=30)), min_size=1
)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(ROWS_STRATEGY, st.integers(2, 12))
def test_indexes_only_texts_sharing_a_window_with_another_document(rows, width):
    doc_windows = [
        (
            doc_id,
            {text[start : start + width] for start in range(len(text) - width + 1)},
        )
        for doc_id, text in rows
    ]
    expected = [
        any(
            doc_id != other_id and windows & other_windows
            for other_id, other_windows in doc_windows
        )
        for doc_id, windows in doc_windows
    ]
    doc_ids, texts = zip(*rows)
    assert (
        anchors.has_shared_window_hash(
            Ragged.of_binary(pa.array(texts)), np.array(doc_ids), width
        ).tolist()
        == expected
    )


def test_splits_only_first_occurrence_of_frequent_passage_into_windows(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_ROUTE_BYTES", 1_000)
    duplicates = [(doc_id, 0, 0, 69, 7, bytes(range(69))) for doc_id in range(100)]
    segments_df = create_table(
        spark, duplicates, f"{suffix_dedup.SPAN_SCHEMA}, route long, text binary"
    )
    assert suffix_dedup._routed(segments_df, 50).count() == 100 + 20
