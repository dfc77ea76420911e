"""Tests that token ids match whole-text tokenization and round-trip through grammar compression and token files."""

import json
import os
import re
import zlib
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import jobs, tokens
from riskloom.llm.arrays import Ragged
from riskloom.llm.grammar import compress
from riskloom.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.comparing import assert_same_rows, records, create_table
from tests.llm.brute_force import pack_ids, token_ids
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, read_rows

FRAGMENTS = [
    *" \n\t\r.,'aZ9éßİΣя語 \u0085 ́\x1c\x00",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


@pytest.mark.parametrize("choice", [jobs.STORAGE_VOCABULARY, jobs.TRAINING_VOCABULARY])
def test_word_level_encoding_matches_whole_text_encoding(spark, choice, monkeypatch):
    vocabulary = tokens.Vocabulary.load(spark, *choice)
    monkeypatch.setattr(tokens, "POOL_IDS", 2_000)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
    def assert_encodings_match(texts):
        assert [ids.tolist() for ids in vocabulary.encode(pa.array(texts))] == [
            token_ids(t, *choice) for t in texts
        ]

    assert_encodings_match()


def test_prefix_space_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], jobs.STORAGE_VOCABULARY[0]).read_text()
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "One, two.\nThree"
    config_json = json.dumps(config)
    ids = tokens.WordEncoder(config_json).encode(Ragged.of_binary(pa.array([text])))
    assert ids.values.tolist() == Tokenizer.from_str(config_json).encode(text).ids


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2), max_size=200),
    st.integers(2, 4),
    st.integers(0, 200),
    st.integers(0, 220),
)
def test_grammar_expands_any_range_and_replaces_all_frequent_pairs(
    ids, min_uses, start, end
):
    grammar = compress(np.array(ids, np.uint32), min_uses)
    assert grammar.expand().tolist() == ids
    assert grammar.expand(start, end).tolist() == ids[start:end]
    pair_counts = Counter(
        pair for pair in pairwise(grammar.sequence.tolist()) if pair[0] != pair[1]
    )
    assert max(pair_counts.values(), default=0) < min_uses


def test_most_frequent_pair_becomes_first_rule():
    grammar = compress(np.array([1, 2, 3, 1, 2, 3, 2, 3, 0]), min_uses=2)
    assert list(zip(grammar.left, grammar.right, grammar.lengths)) == [
        (2, 3, 2),
        (1, 4, 3),
    ]
    assert grammar.sequence.tolist() == [5, 5, 4, 0]


def test_repeated_passage_is_stored_once():
    passage = np.random.default_rng(0).integers(0, 50_000, 300)
    grammar = compress(np.tile(passage, 200))
    assert len(grammar.sequence) + len(grammar.left) < 400


def test_job_returns_offset_and_checksum_per_document(spark, corpus_dir):
    rows = sorted(read_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"])
    encoded = [token_ids(row["text"], *jobs.STORAGE_VOCABULARY) for row in rows]
    expected = [
        {
            "doc_id": row["doc_id"],
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(pack_ids(ids)),
        }
        for row, ids, start in zip(
            rows, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_same_rows(jobs.grammar_token_files(spark, corpus_dir), expected)


def test_reads_range_across_files(spark, byte_vocabulary, tmp_path):
    session = spark.newSession()
    texts = [generate_text(seed, 20) for seed in range(24)]
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = create_table(session, enumerate(texts), "doc_id long, text string")
    write_token_files(docs_df, byte_vocabulary, str(tmp_path), shard_tokens=1)
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 3
    corpus_ids = [
        token_id
        for text in texts
        for token_id in token_ids(text, *jobs.STORAGE_VOCABULARY)
    ]
    range_rows = sorted(
        read_token_range(session, str(tmp_path), 300, len(corpus_ids) - 300).collect()
    )
    assert b"".join(row.ids for row in range_rows) == pack_ids(corpus_ids[300:-300])


def test_reads_ranges_across_shards_with_null_and_duplicate_ids(
    spark, byte_vocabulary, tmp_path
):
    rows = [
        (None, "no id"),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        *enumerate([generate_text(1, 300), *EDGE_CASE_TEXTS], start=2),
    ]
    docs_df = create_table(
        spark, reversed(rows), "doc_id long, text string"
    ).selectExpr("*", "1 AS part", "2 AS ids")
    write_token_files(docs_df, byte_vocabulary, str(tmp_path), shard_tokens=3)
    corpus_ids = [
        token_id
        for _, text in rows
        for token_id in token_ids(text, *jobs.STORAGE_VOCABULARY)
    ]
    stored_rows = records(read_token_files(spark, str(tmp_path)).orderBy("start"))
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert b"".join(row["ids"] for row in stored_rows) == pack_ids(corpus_ids)
    range_rows = sorted(read_token_range(spark, str(tmp_path), 5, 1_500).collect())
    assert b"".join(row.ids for row in range_rows) == pack_ids(corpus_ids[5:1_500])


def test_range_filter_is_pushed_down_to_shard_scan(
    spark, byte_vocabulary, tmp_path, capsys
):
    texts = [generate_text(seed, 20) for seed in range(12)]
    write_token_files(
        create_table(spark, enumerate(texts), "doc_id long, text string"),
        byte_vocabulary,
        str(tmp_path),
        1,
    )
    encoded = [token_ids(text, *jobs.STORAGE_VOCABULARY) for text in texts]
    offsets = list(accumulate(map(len, encoded), initial=0))
    sixth_doc_df = read_token_range(spark, str(tmp_path), offsets[5], offsets[6])
    assert records(sixth_doc_df) == [{"start": offsets[5], "ids": pack_ids(encoded[5])}]
    sixth_doc_df.explain("formatted")
    pushed_filters = "".join(re.findall("PushedFilters: .*", capsys.readouterr().out))
    assert (
        "GreaterThanOrEqual(offset," in pushed_filters
        and "LessThanOrEqual(offset," in pushed_filters
    )
    for start, end in [(7, 7), (offsets[-1], offsets[-1] + 9)]:
        assert records(read_token_range(spark, str(tmp_path), start, end)) == []


def test_empty_input_writes_empty_token_files(spark, byte_vocabulary, tmp_path):
    write_token_files(
        create_table(spark, [], "doc_id long, text string"),
        byte_vocabulary,
        str(tmp_path),
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0
