"""Tests for exact suffix array deduplication and position-independent, content-defined chunk deduplication."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import anchors, chunk_dedup, jobs, suffix_dedup
from riskloom.llm.arrays import Ragged
from riskloom.llm.chunk_dedup import (
    find_chunk_boundaries,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from riskloom.llm.suffix_arrays import build_lcp_array, build_suffix_array
from riskloom.llm.suffix_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows, records, create_table
from tests.llm.brute_force import find_repeated_runs, remove_runs
from tests.llm.made_up import generate_text, read_rows

DOCUMENT_SCHEMA = "doc_id long, text string"


def get_removed_runs(row: dict) -> list[tuple[int, int]]:
    return [(run["start"], run["end"]) for run in row["removed"]]


def split_into_chunks(*texts: str) -> list[bytes]:
    joined = Ragged.of_binary(pa.array(texts))
    return [
        joined.values[start:end].tobytes()
        for start, end in pairwise(find_chunk_boundaries(joined))
    ]


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, bytes]:
    return {
        row["doc_id"]: (row["text"] or "").encode()
        for row in read_rows(corpus_dir, "documents")
    }


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"abab" * 5]), max_size=40).map(
        b"".join
    ),
    st.integers(1, 60),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [b"", *(text[start : start + depth] for start in suffix_array)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == [
        len(commonprefix(pair)) for pair in pairwise(prefixes)
    ]


def test_suffix_array_dedup_matches_brute_force(spark, corpus_dir, texts):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(texts[doc_id]),
            "n_removed": sum(end - start for start, end in runs),
            "n_spans": len(runs),
            "kept_sha256": hashlib.sha256(remove_runs(texts[doc_id], runs)).hexdigest(),
        }
        for doc_id, runs in find_repeated_runs(texts, 50).items()
    ]
    assert_same_rows(jobs.suffix_array_dedup(spark, corpus_dir), expected)


@pytest.mark.parametrize(("width", "bucket_bytes"), [(13, 300), (18, 10_000)])
def test_dedup_is_exact_with_many_shards_and_hot_anchors(
    spark, monkeypatch, width, bucket_bytes
):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 200)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(suffix_dedup, "CROWDED_ROUTE_BYTES", bucket_bytes)
    monkeypatch.setattr(anchors, "TEXT_BYTES_PER_BUCKET", 1_000)
    rng = random.Random(width)
    corpus = {
        7 * n % 61 - 9: "".join(rng.choices("a\x00", k=rng.randint(0, 400)))
        for n in range(61)
    }
    result = records(
        remove_repeated_passages(
            create_table(spark, corpus.items(), DOCUMENT_SCHEMA).repartition(3), width
        )
    )
    expected = find_repeated_runs(
        {doc_id: text.encode() for doc_id, text in corpus.items()}, width
    )
    assert {row["doc_id"]: get_removed_runs(row) for row in result} == expected


def test_periodic_text_is_deduplicated_exactly_without_bucket_skew(spark, monkeypatch):
    for name in ("SHARD_BYTES", "BUCKET_BYTES", "CROWDED_ROUTE_BYTES"):
        monkeypatch.setattr(suffix_dedup, name, 1_000)
    original_route = suffix_dedup._routed
    bucket_sizes = []

    def route_and_record_sizes(segments, width):
        routed_df = original_route(segments, width)
        bucket_sizes.extend(
            row["count"] for row in records(routed_df.groupBy("bucket").count())
        )
        return routed_df

    monkeypatch.setattr(suffix_dedup, "_routed", route_and_record_sizes)
    corpus = {7 * n % 31: generate_text(n, 8) + "la " * (300 + n) for n in range(31)}
    result = records(
        remove_repeated_passages(create_table(spark, corpus.items(), DOCUMENT_SCHEMA))
    )
    expected = find_repeated_runs(
        {doc_id: text.encode() for doc_id, text in corpus.items()}, 50
    )
    assert {row["doc_id"]: get_removed_runs(row) for row in result} == expected
    assert max(bucket_sizes) < sum(bucket_sizes) / 20


def test_whole_characters_option_respects_utf8_boundaries(spark):
    shared = "x" * 60
    docs_df = create_table(
        spark, [(1, f"é{shared}é"), (2, f"©{shared}è")], DOCUMENT_SCHEMA
    )
    result = records(
        remove_repeated_passages(docs_df, whole_characters=True).where("doc_id = 2")
    )
    assert [(row["kept"].decode(), row["n_removed"]) for row in result] == [("©è", 60)]


@pytest.mark.parametrize("operator", [remove_repeated_passages, remove_repeated_chunks])
def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark, operator
):
    repeated_text = generate_text(1, 60)
    unique_text = generate_text(2, 10)
    rows = [
        (1, repeated_text, 0),
        (1, repeated_text, 0),
        (None, repeated_text, 0),
        (2, repeated_text, len(repeated_text)),
        (2, unique_text, 0),
        (3, None, 0),
    ]
    docs_df = create_table(spark, rows, f"{DOCUMENT_SCHEMA}, start long").selectExpr(
        "*", "'x' AS variant", "'x' AS n_removed"
    )
    result = records(operator(docs_df))
    assert sorted(
        (row["start"], row["n_removed"], row["variant"]) for row in result
    ) == sorted((n_removed, n_removed, "x") for _, _, n_removed in rows)
    assert [row["text"] for row in result if row["doc_id"] == 3] == [None]
    assert operator(docs_df.limit(0)).count() == 0


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        rolling_hash = (
            2 * rolling_hash + int(compute_gear_hashes(np.array([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert compute_gear_hashes(data).tolist() == expected


def test_chunks_are_stable_under_insertions_and_independent_of_adjacent_texts():
    text = generate_text(1, 2_000)
    chunks = split_into_chunks(text)
    shifted_chunks = split_into_chunks(f"{text[:5000]}inserted{text[5000:]}")
    assert b"".join(chunks) == text.encode()
    assert len(set(chunks) - set(shifted_chunks)) <= 3
    assert (
        split_into_chunks("before", "", text, "after")[
            len(split_into_chunks("before")) : -len(split_into_chunks("after"))
        ]
        == chunks
    )
    assert len(text) / len(chunks) == pytest.approx(2 * chunk_dedup.RADIUS + 1, rel=0.1)
    assert (
        max(map(len, split_into_chunks("a" * 5_000)))
        == chunk_dedup.MAX_CHUNK_RADII * chunk_dedup.RADIUS
    )


def test_chunk_dedup_removes_only_repeated_bytes_and_detects_long_passages(
    spark, corpus_dir, texts
):
    all_runs = find_repeated_runs(texts, 8)
    long_runs = find_repeated_runs(texts, 280)
    result = records(jobs.gear_chunk_dedup(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        doc_id = row["doc_id"]
        assert (row["text"] or "").encode() == remove_runs(
            texts[doc_id], get_removed_runs(row)
        )
        assert all(
            any(a <= start + 7 and end - 7 <= b for a, b in all_runs[doc_id])
            for start, end in get_removed_runs(row)
        )
        assert row["n_removed"] >= 0.4 * sum(
            end - start for start, end in long_runs[doc_id]
        )
