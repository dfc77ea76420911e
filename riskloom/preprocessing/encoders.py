"""Individual categorical encoders. Each is fitted from a ``LevelCounts`` and replaces the columns it covers."""

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.frames import with_columns
from riskloom.preprocessing.codes import CategoryCodes
from riskloom.preprocessing.levels import KNOWN_ORDERS, LevelCounts, count_indicators


def ordinal(rows: DataFrame, levels: LevelCounts) -> DataFrame:
    """Encode each level as its index in the natural order, or -1 if unseen in training."""
    columns = list(levels.level_counts)
    encoded_df = CategoryCodes.of(
        levels.positions(columns, KNOWN_ORDERS), levels.level_counts
    ).apply(rows)
    return with_columns(
        encoded_df, {name: f"int(coalesce({name}, -1))" for name in columns}
    )


def target(rows: DataFrame, levels: LevelCounts) -> DataFrame:
    """Encode each level as its smoothed default rate, or the overall rate if unseen in training."""
    columns = list(levels.level_counts)
    encoded_df = CategoryCodes.of(
        levels.default_rates(columns), levels.level_counts
    ).apply(rows)
    return with_columns(
        encoded_df,
        {
            name: f"coalesce({name}, {sql.double(levels.default_rate)})"
            for name in columns
        },
    )


def encode_frequency(rows: DataFrame, levels: LevelCounts) -> DataFrame:
    """Encode each level as its relative frequency in the training data, or 0 if unseen in training."""
    columns = list(levels.level_counts)
    encoded_df = CategoryCodes.of(levels.shares(columns), levels.level_counts).apply(
        rows
    )
    return with_columns(encoded_df, {name: f"coalesce({name}, 0D)" for name in columns})


def one_hot(rows: DataFrame, levels: LevelCounts) -> DataFrame:
    """Encode each column as an indicator array in code point order; dropped and unseen levels are all zeros."""
    columns = list(levels.level_counts)
    indicator_exprs = {}
    for name, count in levels.level_counts.items():
        positions_expr = (
            f"sequence({count - count_indicators(count)}, {count - 1})"
            if count
            else "array_repeat(0, 0)"
        )
        indicator_exprs[name] = (
            f"transform({positions_expr}, _position -> IF(_position = {name}, 1, 0))"
        )
    return with_columns(
        CategoryCodes.of(levels.positions(columns), levels.level_counts).apply(rows),
        indicator_exprs,
    )


def sparse_one_hot(rows: DataFrame, levels: LevelCounts) -> DataFrame:
    """One-hot encode all columns into one sparse vector (``width``, ``hot_positions``), dropping each first level."""
    columns = list(levels.level_counts)
    position_exprs, width = [], 0
    for name, count in levels.level_counts.items():
        position_exprs.append(f"IF({name} > 0, {width} + bigint({name}) - 1, NULL)")
        width += max(count - 1, 0)
    encoded_df = CategoryCodes.of(levels.positions(columns), levels.level_counts).apply(
        rows
    )
    sparse_exprs = {
        "width": f"{width}L",
        "hot_positions": f"array_compact({sql.array(position_exprs)})",
    }
    return with_columns(encoded_df, sparse_exprs).drop(*columns)
