"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

Labelled pages are used to estimate the probability that each kind of token belongs to the main text. A word scores
that probability, and a tag is penalised in proportion to its complement. Text-heavy regions therefore score high and
markup-heavy regions score low, and a linear scan finds the contiguous region with the highest total.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64

from riskloom.llm.html_tokens import INLINE_TAGS, PROSE_TAGS, Token, tokenize
from riskloom.llm.tables import repartition_if_small
from riskloom.llm.tasks import (
    Batches,
    Columns,
    add_columns,
    split_batches_by_bytes,
    map_batches,
)
from riskloom.operators.frames import aggregate
from riskloom.session import collect_summary_records

MAX_LABELLED_PAGES = 2_000

# Penalty for a tag that is never part of the main text, in units of words that always are.
TAG_COST = 6.0

# Prior main-text probability for each feature kind, and the pseudo-count that weights the prior.
_PRIORS = {
    "prose words": 0.95,
    "loose words": 0.6,
    "linked words": 0.1,
    "outlying words": 0.02,
    "furniture words": 0.001,
    "inset words": 0.001,
    "text tag": 0.99,
    "inset tag": 0.999,
    "article tag": 0.99,
    "layout tag": 0.7,
    "outlying tag": 0.01,
    "furniture tag": 0.01,
}
_PRIOR_OBSERVATIONS = 20
_LAYOUT_TAGS = frozenset(
    "article body center div head html main meta section table".split()
)


@dataclass(frozen=True)
class TokenWeights:
    """Total and main-text occurrence counts per feature. Unseen features fall back to the priors."""

    seen: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return the token's score, which is positive for words and negative for tags."""
        kind, name = _get_token_feature(token)
        total_count, main_count = self.seen.get((kind, name), (0, 0))
        probability = (main_count + _PRIOR_OBSERVATIONS * _PRIORS[kind]) / (
            total_count + _PRIOR_OBSERVATIONS
        )
        return (
            TAG_COST * (probability - 1)
            if token.tag
            else probability * _count_token_units(token)
        )

    def main_text(self, html: str) -> str:
        """Return the text of the highest-scoring region, excluding any embedded boilerplate."""
        tokens = tokenize(html)
        start, end = find_max_subarray([self.score(token) for token in tokens])
        # Expand the region to block boundaries so that partially covered blocks are included in full.
        while 0 < start < end and not _ends_block(tokens[start - 1]):
            start -= 1
        while start < end < len(tokens) and not _ends_block(tokens[end]):
            end += 1
        return _render_text(
            tokens[start:end], lambda token: token.context.zone == "page"
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace the ``text`` column with the main text extracted from the full ``html``.

    Whitespace within a block is collapsed to one space, and blocks are separated by a blank line. Null, empty and
    textless pages produce an empty string, and ties go to the first region. All rows are preserved, including
    duplicates, and empty input produces empty output.
    """

    def extract_batch(html_array: pa.Array) -> Columns:
        return [[weights.main_text(html) for html in html_array.to_pylist()]]

    return add_columns(
        repartition_if_small(pages), _sanitize_html(), extract_batch, "text string"
    )


def fit_token_weights(labelled_pages: DataFrame) -> TokenWeights:
    """Fit token weights by counting features in pages with ``html`` and ``main_text``. Null labels are ignored."""

    def count_features(batches: Batches) -> Iterator[Columns]:
        total_counts, main_counts = Counter(), Counter()
        for batch in split_batches_by_bytes(batches, "html"):
            for page in batch.to_pylist():
                tokens = tokenize(page["html"])
                for token, is_main in zip(
                    tokens, _label_tokens(tokens, page["main_text"])
                ):
                    total_counts[_get_token_feature(token)] += _count_token_units(token)
                    main_counts[_get_token_feature(token)] += (
                        _count_token_units(token) * is_main
                    )
        kinds = [kind for kind, _ in total_counts]
        names = [name for _, name in total_counts]
        yield kinds, names, list(total_counts.values()), [
            main_counts[feature] for feature in total_counts
        ]

    pages = labelled_pages.where("main_text IS NOT NULL").select(
        _sanitize_html(), "main_text"
    )
    counts = map_batches(
        pages, count_features, "kind string, name string, total long, main long"
    )
    rows = collect_summary_records(
        aggregate(counts, ["kind", "name"], total="sum(total)", main="sum(main)")
    )
    return TokenWeights(
        {(row["kind"], row["name"]): (row["total"], row["main"]) for row in rows}
    )


def label_by_markup(pages: DataFrame, limit: int = MAX_LABELLED_PAGES) -> DataFrame:
    """Return ``html, main_text`` for up to ``limit`` pages that have an ``<article>`` or ``<main>`` element.

    These weak labels substitute for manual ones. Weights learned from them also apply to pages without such markup.
    """
    marked_pages = pages.select(_sanitize_html()).where(
        col("html").rlike(r"(?i)<(article|main)[\s>]")
    )
    num_partitions = pages.sparkSession.sparkContext.defaultParallelism
    hashed = marked_pages.withColumn("draw", xxhash64("html"))
    hash_cutoff = (
        hashed.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(limit)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = (
        hashed.where(col("draw") <= lit(hash_cutoff))
        .dropDuplicates(["draw"])
        .select("html")
        .repartition(num_partitions)
    )

    def is_in_article(token: Token) -> bool:
        return token.context.in_article and token.context.zone == "page"

    def label_batch(html_array: pa.Array) -> Columns:
        return [
            [
                _render_text(tokenize(html), is_in_article) or None
                for html in html_array.to_pylist()
            ]
        ]

    return add_columns(sample, col("html"), label_batch, "main_text string")


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return the half-open range of the first maximum-sum subarray, or an empty range if no score is positive."""
    best_sum = 0.0
    best_range = (0, 0)
    current_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, index
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_range = (start, index + 1)
    return best_range


def _sanitize_html() -> Column:
    return make_valid_utf8(coalesce("html", lit(""))).alias("html")


def _get_token_feature(token: Token) -> tuple[str, str]:
    """Return the feature kind and element name. Unknown elements share one name to keep the feature set fixed."""
    tag, context = token.tag, token.context
    if context.zone != "page":
        return f"{context.zone} {'tag' if tag else 'words'}", ""
    if tag in PROSE_TAGS or tag in INLINE_TAGS:
        return "text tag", tag
    if tag:
        return "article tag" if context.in_article else "layout tag", (
            tag if tag in _LAYOUT_TAGS else ""
        )
    if context.in_link and context.block != "p":
        return "linked words", ""
    return (
        ("prose words", context.block)
        if context.block in PROSE_TAGS
        else ("loose words", "")
    )


def _count_token_units(token: Token) -> int:
    """Return 1 for a tag or the word count for text. Languages without spaces count one word per 12 characters."""
    return (
        1 if token.tag else max(len(token.text.split()), len(token.text.strip()) // 12)
    )


def _ends_block(token: Token) -> bool:
    return bool(token.tag) and token.tag not in INLINE_TAGS


def _iter_blocks(
    tokens: Sequence[Token], predicate: Callable[[Token], bool]
) -> Iterator[tuple[int, int, str]]:
    """Yield each block's token range and the text of its tokens matching ``predicate``, skipping blank results."""
    start, parts = 0, []
    for index, token in enumerate([*tokens, None]):
        if token is None or _ends_block(token):
            if parts and (text := " ".join("".join(parts).split())):
                yield start, index, text
            start, parts = index + 1, []
        elif predicate(token):
            parts.append(" " if token.tag == "br" else token.text)


def _render_text(tokens: Sequence[Token], predicate: Callable[[Token], bool]) -> str:
    return "\n\n".join(text for _, _, text in _iter_blocks(tokens, predicate))


def _label_tokens(tokens: Sequence[Token], main_text: str) -> list[bool]:
    """Label as main text the blocks found in ``main_text`` and the tags around and between them."""
    paragraphs = {" ".join(paragraph.split()) for paragraph in main_text.split("\n\n")}
    blocks = _iter_blocks(tokens, lambda token: token.context.zone == "page")
    main_blocks = [(start, end) for start, end, text in blocks if text in paragraphs]
    main_range = (
        range(main_blocks[0][0] - 1, main_blocks[-1][1] + 1)
        if main_blocks
        else range(0)
    )
    labels = [
        bool(token.tag) and index in main_range for index, token in enumerate(tokens)
    ]
    for start, end in main_blocks:
        labels[start:end] = [True] * (end - start)
    return labels
