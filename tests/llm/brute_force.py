"""Brute-force reference implementations used to verify the operators."""

import math
import os
import re
import struct
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer


@cache
def _tokenizer(file_name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file_name))


@cache
def token_ids(text: str | None, file_name: str, end_id: int) -> list[int]:
    return [
        *_tokenizer(file_name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def find_repeated_runs(
    texts: Mapping[int, bytes], window_size: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each text's byte ranges covered by ``window_size``-byte substrings that occur in a text with a lower ID."""
    seen, runs_by_id = set(), {}
    for doc_id, text in sorted(texts.items()):
        windows = [
            text[start : start + window_size]
            for start in range(len(text) - window_size + 1)
        ]
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        seen.update(windows)
        runs_by_id[doc_id] = [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    return runs_by_id


def remove_runs(text: bytes, runs: Iterable[tuple[int, int]]) -> bytes:
    for start, end in sorted(runs, reverse=True):
        text = text[:start] + text[end:]
    return text


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def find_similar_pairs(sets: Mapping[int, set]) -> list[tuple[int, int]]:
    candidates = [
        (a, b)
        for a, b in combinations(sets, 2)
        if sets[b] and 0.7 < len(sets[a]) / len(sets[b]) < 1.3
    ]
    return [
        (a, b)
        for a, b in candidates
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_valid_vectors(rows: Iterable[Mapping]) -> dict[int, list[float]]:
    vectors = {row["vec_id"]: row["embedding"] or [] for row in rows}
    return {
        vec_id: v
        for vec_id, v in vectors.items()
        if any(v) and all(x is not None and math.isfinite(x) for x in v)
    }


def cosine_similarity(a: list[float], b: list[float]) -> float:
    return math.sumprod(a, b) / (math.hypot(*a) * math.hypot(*b))
