"""Language identification with error-correcting output codes.

Each language is assigned a codeword. For each bit, a binary naive Bayes classifier over hashed byte n-grams separates
the languages with that bit set from the rest. The prediction is the language whose codeword is nearest to the
classifiers' margins, which tolerates a few bit errors. A text close to two codewords is flagged as ambiguous.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    xxhash64,
)

from riskloom.llm.arrays import Ragged
from riskloom.llm.tables import repartition_if_small, stored
from riskloom.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    split_batches_by_bytes,
    map_batches,
)
from riskloom.session import collect_summary_records, create_summary_table
from riskloom.storage.scratch import scratch_scope

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 3_000

# A text is ambiguous if the ratio of the lowest codeword loss to the second lowest exceeds this threshold.
AMBIGUITY_THRESHOLD = 0.9

_NGRAM_SIZES = (1, 2, 3, 4)
_BUCKET_BITS = 17
_SMOOTHING = 1e-6
# Margins are averaged over a text's n-grams and shrunk towards zero, as if it had this many extra uninformative bytes.
_NEUTRAL_BYTES = 8
_MAX_MARGIN = 2.0
_SCORE_SHARPNESS = 3
_EXHAUSTIVE_CODE_LANGUAGES = 6

_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``code`` has one codeword of +1 and -1 per language, and ``weights`` has one row
    of n-gram weights per bit. A bit's margin is its mean weight times ``scale`` plus ``shift``. ``trust`` holds the
    decoding weight of each bit for each language."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    trust: np.ndarray

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Return the exponential loss of each text against each codeword, for loss-weighted decoding."""
        if len(self.languages) < 2:
            return np.ones((len(texts), len(self.languages)))
        means, byte_lengths = _compute_mean_weights(texts, self.weights)
        margins = np.clip(means * self.scale + self.shift, -_MAX_MARGIN, _MAX_MARGIN)
        margins *= (byte_lengths / (byte_lengths + _NEUTRAL_BYTES))[:, None]
        return (
            np.exp(-margins) @ (self.trust * (self.code > 0)).T
            + np.exp(margins) @ (self.trust * (self.code < 0)).T
        )

    def predict(
        self, texts: pa.Array, ambiguity_threshold: float = AMBIGUITY_THRESHOLD
    ) -> Columns:
        """Return the predicted language, score and ambiguity flag for each text."""
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.zeros(len(texts), bool),
            )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        losses = self.losses(texts)
        sorted_losses = np.sort(losses, axis=1)
        scores = 1 / ((sorted_losses[:, :1] / sorted_losses) ** _SCORE_SHARPNESS).sum(
            axis=1
        )
        is_ambiguous = (
            sorted_losses[:, :1] > ambiguity_threshold * sorted_losses[:, 1:2]
        ).any(axis=1)
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[losses.argmin(axis=1)],
            UNDETERMINED,
        )
        return predictions, scores * has_letter, is_ambiguous & has_letter


@scratch_scope()
def fit_language_model(
    labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the full ``text`` of at most ``documents_per_language`` rows per ``lang``.

    Rows are sampled by text hash. Rows with a null language or no letters are ignored, as are all other columns.
    """
    languages, sample_df = _sample_per_language(labelled, documents_per_language)
    codewords = build_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(languages, codewords, *np.empty((4, 0)))
    weights = _compute_bit_weights(_count_ngrams(sample_df, len(languages)), codewords)
    broadcast_weights = sample_df.sparkSession.sparkContext.broadcast(weights)

    def compute_means(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_bytes(batches, "text"):
            yield batch["language"], list(
                _compute_mean_weights(batch["text"], broadcast_weights.value)[0]
            )

    means_table = (
        map_batches(sample_df, compute_means, "language int, means array<double>")
        .toArrow()
        .combine_chunks()
    )
    means = (
        means_table["means"].chunk(0).flatten().to_numpy().reshape(len(means_table), -1)
    )
    means_by_language = [
        means[means_table["language"].to_numpy() == index]
        for index in range(len(languages))
    ]
    return LanguageModel(
        languages, codewords, weights, *_calibrate_bits(means_by_language, codewords)
    )


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    ambiguity_threshold: float = AMBIGUITY_THRESHOLD,
) -> DataFrame:
    """Add or replace ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, based only on the full ``text``.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no languages.
    Ties are broken by language sort order. All rows are preserved, including duplicates, and empty input returns an
    empty result.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, ambiguous boolean"
    return add_columns(
        repartition_if_small(docs_df),
        _sanitize_text(),
        lambda texts: broadcast_model.value.predict(texts, ambiguity_threshold),
        schema,
    )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages; for more, pick the best-separated random balanced code."""
    if num_languages < 2:
        return np.empty((num_languages, 0))
    if num_languages <= _EXHAUSTIVE_CODE_LANGUAGES:
        return (
            np.arange(1, 1 << num_languages - 1) >> np.arange(num_languages)[:, None]
            & 1
        ) * 2.0 - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    candidate_codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidate_codes,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _sanitize_text() -> Column:
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def _sample_per_language(
    labelled: DataFrame, limit: int
) -> tuple[list[str], DataFrame]:
    """Return the sorted languages and a ``language, text`` sample: one text per hash bucket, ``limit`` buckets each."""
    valid_df = labelled.select("lang", _sanitize_text()).where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.withColumn(
        "draw", pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53)
    )
    stats_df = hashed_df.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts"), F.min("draw").alias("least")
    )
    sampling_rates = [
        {
            "lang": row["lang"],
            "language": index,
            "share": max(row["least"], 2 * limit / row["texts"]),
        }
        for index, row in enumerate(collect_summary_records(stats_df.orderBy("lang")))
    ]
    rates_df = create_summary_table(
        labelled.sparkSession, sampling_rates, "lang string, language int, share double"
    )
    downsampled_df = hashed_df.join(broadcast(rates_df), "lang").where("draw <= share")
    grouped_by_bucket = downsampled_df.groupBy(
        "language", pmod(xxhash64("draw"), lit(limit))
    )
    sample_df = grouped_by_bucket.agg(min_by("text", "draw").alias("text")).select(
        "language", "text"
    )
    return [row["lang"] for row in sampling_rates], stored(sample_df)


def _count_ngrams(sample_df: DataFrame, num_languages: int) -> np.ndarray:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros((num_languages, 1 << _BUCKET_BITS), np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            texts, ngram_buckets = _extract_ngrams(batch["text"])
            language_offsets = np.repeat(
                batch["language"].to_numpy().astype(np.int64) << _BUCKET_BITS,
                texts.lengths,
            )
            for buckets in ngram_buckets:
                np.add.at(counts.ravel(), language_offsets + buckets, 1)
        nonzero_indices = np.flatnonzero(counts)
        yield nonzero_indices, counts.ravel()[nonzero_indices]

    num_partitions = sample_df.sparkSession.sparkContext.defaultParallelism
    totals = (
        map_batches(
            sample_df.coalesce(num_partitions), count_partition, "cell long, count long"
        )
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(num_languages << _BUCKET_BITS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(num_languages, -1)


def _compute_bit_weights(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Return each n-gram's log-likelihood ratio between the two classes of each bit, weighting languages equally."""
    frequencies = counts / counts.sum(axis=1, keepdims=True) + _SMOOTHING
    positive_freqs, negative_freqs = (
        (mask / mask.sum(axis=0)).T @ frequencies
        for mask in (codewords > 0, codewords < 0)
    )
    return np.log(positive_freqs / negative_freqs).astype(np.float32)


def _calibrate_bits(
    means_by_language: list[np.ndarray], codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``scale``, ``shift`` and ``trust``. Each bit is scaled so the closest languages of its two classes map to
    +1 and -1. ``trust`` is the bit's smoothed accuracy on each language's texts, normalized across bits.
    """
    medians = np.array([np.median(means, axis=0) for means in means_by_language])
    min_positive = np.where(codewords > 0, medians, np.inf).min(axis=0)
    max_negative = np.where(codewords < 0, medians, -np.inf).max(axis=0)
    scale = 2 / np.maximum(
        min_positive - max_negative, 0.1 * np.ptp(medians, axis=0) + 1e-9
    )
    shift = -scale * (min_positive + max_negative) / 2
    correct_counts = [
        ((means * scale + shift) * codeword > 0).sum(axis=0) + 1
        for means, codeword in zip(means_by_language, codewords)
    ]
    return (
        scale,
        shift,
        np.array(correct_counts) / np.sum(correct_counts, axis=1, keepdims=True),
    )


def _compute_mean_weights(
    column: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean weight per byte for each bit, and its normalized length in bytes."""
    texts, ngram_buckets = _extract_ngrams(column)
    starts = texts.offsets[:-1]
    sums = [
        np.add.reduceat(
            sum(bit_weights.take(buckets) for buckets in ngram_buckets),
            starts,
            dtype=np.float64,
        )
        for bit_weights in weights
    ]
    return np.column_stack(sums) / texts.lengths[:, None], texts.lengths


def _extract_ngrams(column: pa.Array) -> tuple[Ragged, list[np.ndarray]]:
    """Return lowercased texts with one space after each word, and hash buckets for the n-grams ending at each byte."""
    lowercased = Ragged.of_binary(pc.utf8_lower(column))
    letters = _LETTERS_ONLY_TABLE.take(lowercased.values)
    padded = Ragged.of_lengths(
        np.insert(letters, lowercased.offsets[1:], _SPACE), lowercased.lengths + 1
    )
    keep_mask = padded.values != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    # Always keep the first byte so that no text is empty.
    keep_mask[padded.offsets[:-1]] = True
    positions = np.flatnonzero(keep_mask)
    texts = Ragged(
        padded.values.take(positions), np.searchsorted(positions, padded.offsets)
    )

    ngrams = np.zeros(len(texts.values), np.uint32)
    ngram_buckets = []
    for size in _NGRAM_SIZES:
        prefixes = np.roll(ngrams, 1)
        prefixes[texts.offsets[:-1]] = _SPACE * (size > 1)
        ngrams = prefixes << 8 | texts.values
        ngram_buckets.append(
            (ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS).astype(np.intp)
        )
    return texts, ngram_buckets
