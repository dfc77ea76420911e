"""Text tokenization with a word-level cache, calling the ``tokenizers`` library only on cache misses."""

import os
import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from riskloom.llm.arrays import Ragged, sliding_uint64, gather
from riskloom.llm.tables import repartition_if_small, text_bytes
from riskloom.llm.tasks import add_columns

# Each worker caches 2^21 words of up to 23 bytes and resets the cache when the token id pool fills. This uses 96 MB.
SLOT_BITS = 21
KEY_BYTES = 23
POOL_IDS = 1 << 23

# Latin, Greek and Cyrillic letters lie below this code point, and none of them combines with an adjacent letter.
_PLAIN_LETTERS_END = 0x530
_PROBE_TEXT = "It's 3.5 o'clock,  they'll say:\n\n  «Ünï çödé»\tΟΔΟΣ. x_y  ;z\r\n日本 語!? a  b  c, é. "


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the EOS token id appended to every document."""

    definition: Broadcast
    end_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, end_id: int, folder: str | None = None
    ) -> Self:
        """Load and broadcast ``file_name`` from a local ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        return cls(spark.sparkContext.broadcast(definition), end_id)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's uint32 token ids followed by ``end_id``. No other special tokens are added."""
        ids = _get_cached_encoder(self.definition.value).encode(Ragged.of_binary(texts))
        return Ragged.of_lengths(
            np.insert(ids.values, ids.offsets[1:], self.end_id), ids.lengths + 1
        )


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of ``text`` including EOS. Null text is treated as empty."""
    return add_columns(
        repartition_if_small(docs),
        text_bytes(),
        lambda texts: [vocabulary.encode(texts).lengths],
        "n_tokens long",
    )


class WordEncoder:
    """Encodes texts word by word, using a direct-mapped cache of each word's token ids.

    Most BPE tokenizers never merge across whitespace or from a letter into punctuation, so a text's token ids are the
    concatenation of its words' ids. If a probe text shows otherwise, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spellings = self._tokenizer.model, _get_plain_char_map(
            self._tokenizer
        )
        self._plain_word = re.compile(
            f" ?[a{''.join(map(chr, self._spellings)).strip()}]+"
        )
        self._cuts_words = True
        self._forget()
        probe_ids = self.encode(
            Ragged.of_binary(pa.array([_PROBE_TEXT]))
        ).values.tolist()
        if (
            probe_ids
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            self._cuts_words, self._spellings = False, {}
            self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        if self._pooled > POOL_IDS:
            self._forget()
        boundaries = (
            _find_word_boundaries(texts.values)
            if self._cuts_words
            else np.zeros(len(texts.values) + 1, bool)
        )
        boundaries[texts.offsets] = True
        words = Ragged(texts.values, np.flatnonzero(boundaries))
        pool_refs = self._places(words).view(np.int64)
        ids = gather(self._pool, pool_refs >> 32, pool_refs & 0xFFFFFFFF)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(words.offsets, texts.offsets)]
        )

    def _forget(self) -> None:
        # Each slot holds a three-uint64 cache key, then the packed offset and count of the word's ids in the pool.
        self._slots = np.zeros((1 << SLOT_BITS, 4), np.uint64)
        self._pool = np.empty(POOL_IDS, "<u4")
        self._pooled = 0

    def _places(self, words: Ragged) -> np.ndarray:
        key = _key(words)
        hashes = (
            key[0] * 0x9E3779B97F4A7C15
            + key[1] * 0xC2B2AE3D27D4EB4F
            + key[2] * 0x165667B19E3779F9
        )
        slots = (hashes >> (64 - SLOT_BITS)).view(np.int64)
        entries = self._slots.take(slots, axis=0)
        pool_refs = entries[:, 3].copy()
        misses = np.flatnonzero(
            (entries[:, 0] != key[0])
            | (entries[:, 1] != key[1])
            | (entries[:, 2] != key[2])
        )
        if len(misses):
            distinct = words.take(misses).to_binary().dictionary_encode()
            pool_refs[misses] = self._add_to_pool(distinct.dictionary.to_pylist())[
                distinct.indices.to_numpy()
            ]
            cacheable = misses[words.lengths[misses] <= KEY_BYTES]
            self._slots[slots[cacheable]] = np.column_stack(
                [column[cacheable] for column in (*key, pool_refs)]
            )
        return pool_refs

    def _ids(self, word: str) -> list[int]:
        if self._spellings and self._plain_word.fullmatch(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spellings))
            ]
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _add_to_pool(self, words: list[bytes]) -> np.ndarray:
        id_lists = [self._ids(word.decode(errors="replace")) for word in words]
        ids = Ragged.of_lengths(
            np.fromiter(chain.from_iterable(id_lists), "<u4"),
            np.fromiter(map(len, id_lists), int),
        )
        start, self._pooled = self._pooled, self._pooled + len(ids.values)
        if self._pooled > len(self._pool):
            self._pool = np.concatenate((self._pool[:start], ids.values))
        else:
            self._pool[start : self._pooled] = ids.values
        return ((start + ids.offsets[:-1]) << 32 | ids.lengths).view(np.uint64)


_get_cached_encoder = lru_cache(maxsize=1)(WordEncoder)

# Bit masks, indexed by word length, that select the word's bytes in each of the key's three uint64 values.
_KEY_MASKS = np.array(
    [
        [
            (1 << 8 * min(max(length - offset, 0), 8)) - 1
            for length in range(KEY_BYTES + 1)
        ]
        for offset in (0, 8, 16)
    ],
    np.uint64,
)


def _get_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space and each plain letter to its normalized, pre-tokenized form.

    Words made of these characters can be passed directly to the model, which takes a third of the time. The map is
    empty if the tokenizer has an added token that could occur in such a word.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        tokenizer.pre_tokenizer is None
        or len(pre_tokenize(" a")) != 1
        or any(not text or text.isalpha() for text in added_tokens)
    ):
        return {}
    probes = {
        code_point: pre_tokenize(f"a{chr(code_point)}a")
        for code_point in range(_PLAIN_LETTERS_END)
        if chr(code_point).isalpha()
    }
    letters = {
        code_point: pieces[0][1:-1]
        for code_point, pieces in probes.items()
        if len(pieces) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **letters}


def _key(words: Ragged) -> list[np.ndarray]:
    """Pack each word's first 23 bytes and length into a three-uint64 cache key. Longer words always miss the cache."""
    starts = words.offsets[:-1]
    lengths = words.lengths
    source = sliding_uint64(words.values, 16)
    prefix_lengths = np.minimum(lengths, KEY_BYTES)
    key = [
        source[8 * index :][starts] & masks.take(prefix_lengths)
        for index, masks in enumerate(_KEY_MASKS)
    ]
    key[2] |= np.minimum(lengths, KEY_BYTES + 1).view(np.uint64) << 56
    return key


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a word may start, with an extra entry for the end of ``data``."""
    prev, curr = data[:-1], data[1:]
    boundaries = np.zeros(len(data) + 1, bool)
    space_after_visible = (
        (prev > ord(" ")) & (prev < 127) & ((curr == ord(" ")) | (curr == ord("\n")))
    )
    punct_after_letter = ((prev | 32) - np.uint8(ord("a")) < 26) & (
        (curr == ord(".")) | (curr == ord(","))
    )
    boundaries[1:-1] = space_after_visible | punct_after_letter
    # In UTF-8, non-ASCII whitespace always has a lead byte of C2 or E1 to E3.
    boundaries[:-2] |= (
        (prev == ord(" "))
        & (curr > ord(" "))
        & (curr != 0xC2)
        & (curr - np.uint8(0xE1) > 2)
    )
    return boundaries
