"""Remove byte ranges from documents."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, shiftleft

from riskloom.llm.arrays import merge_intervals
from riskloom.llm.tables import text_bytes
from riskloom.llm.tasks import prepare_workers, get_temp_column_name

SPAN_SCHEMA = "doc_id long, variant int, start int, end int"

_REMOVAL_SCHEMA = (
    "kept binary, removed array<struct<start: int, end: int>>, n_removed long"
)
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_TYPE = pa.struct(
    [
        ("kept", pa.binary()),
        ("removed", pa.list_(_SPAN_TYPE)),
        ("n_removed", pa.int64()),
    ]
)


def text_variant() -> Column:
    """Return a hash of ``text`` that distinguishes different texts with the same id."""
    return F.hash("text").alias("variant")


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text`` (as bytes) from rows with a non-null id."""
    return docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_variant(), text_bytes()
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    min_length: int = 1,
    whole_characters: bool = False,
) -> DataFrame:
    """Merge ``spans`` and remove the resulting ranges that are at least ``min_length`` bytes long.

    With ``whole_characters``, each range is shrunk to UTF-8 character boundaries. All rows of ``docs`` are preserved,
    with these columns added or replaced: ``kept`` (the remaining bytes), ``removed`` (the half-open byte ranges that
    were removed) and ``n_removed``.
    """
    prepare_workers(docs.sparkSession)
    temp_col = get_temp_column_name(docs)
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    spans_by_text = spans.groupBy("doc_id", "variant").agg(collect_list(packed_span))
    spans_by_text = spans_by_text.toDF(
        f"{temp_col}id", f"{temp_col}variant", temp_col
    ).hint("shuffle_hash")
    join_condition = [
        col("doc_id") == col(f"{temp_col}id"),
        text_variant() == col(f"{temp_col}variant"),
    ]

    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            _remove_spans_from_texts(texts, span_lists, min_length, whole_characters),
            _REMOVAL_TYPE,
        )

    result = arrow_udf(remove_batch_spans, _REMOVAL_SCHEMA).asNondeterministic()(
        text_bytes(), temp_col
    )
    joined = docs.join(spans_by_text, join_condition, "left").withColumn(
        temp_col, result
    )
    return joined.withColumns(
        {name: col(temp_col)[name] for name in _REMOVAL_TYPE.names}
    ).drop(*spans_by_text.columns)


def _remove_spans_from_texts(
    texts: pa.Array, span_lists: pa.ListArray, min_length: int, whole_characters: bool
) -> Iterator[tuple]:
    packed_spans = span_lists.values.to_numpy()
    offsets = span_lists.offsets.to_numpy()
    for text_scalar, list_start, list_end in zip(texts, offsets, offsets[1:]):
        text, removed = text_scalar.as_py(), []
        if list_start < list_end:
            starts, ends = merge_intervals(
                packed_spans[list_start:list_end] >> 32,
                packed_spans[list_start:list_end] & 0xFFFFFFFF,
            )
            meets_min_length = ends - starts >= min_length
            removed = list(
                zip(starts[meets_min_length].tolist(), ends[meets_min_length].tolist())
            )
        if whole_characters:
            removed = [
                (start, end)
                for start, end in (
                    _align_to_utf8_boundaries(text, *span) for span in removed
                )
                if start < end
            ]
        boundaries = [
            0,
            *(boundary for span in removed for boundary in span),
            len(text),
        ]
        remaining_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        yield remaining_text, removed, len(text) - len(remaining_text)


def _align_to_utf8_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a byte range until neither end points at a UTF-8 continuation byte."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
