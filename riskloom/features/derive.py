"""Compute feature columns from declarative definitions.

Features are plain dictionaries from name to definition, so feature sets can be combined by union. A definition
is a row-wise SQL expression, a ``Rank``, a ``GroupStatistic`` or a ``CompositeFeature``. Expressions can
reference ranks and group statistics, and statistics can be grouped by ranks. Input columns are quoted in
backticks; features with missing inputs are skipped. Names with a leading underscore are intermediate columns.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.operators.relative import (
    ROW_ID,
    GroupStatistic,
    GroupStatistics,
    Rank,
    build_rank_table,
    with_row_ids,
)
from riskloom.storage.scratch import materialize


@dataclass(frozen=True)
class CompositeFeature:
    """A feature whose SQL expression is built by ``combine`` from the ``parts`` whose input columns exist."""

    parts: Collection[str]
    combine: Callable[[list[str]], str]


type Definition = str | Rank | GroupStatistic | CompositeFeature
type Features = Mapping[str, Definition]


def add_features(
    df: DataFrame, features: Features, within: Sequence[str] = ()
) -> DataFrame:
    """Append the feature columns to ``df``, replacing any existing column of the same name.

    Ranks and group statistics are computed over all rows, or per partition of the ``within`` columns.
    """
    features = _filter_computable_features(features, df.columns)
    output_columns = dict.fromkeys([*df.columns, *feature_names(features)])
    ranks = {name: rank for name, rank in features.items() if isinstance(rank, Rank)}
    aggregates = {
        name: aggregate
        for name, aggregate in features.items()
        if isinstance(aggregate, GroupStatistic)
    }
    if ranks or aggregates:
        df = _add_ranks_and_aggregates(with_row_ids(df), ranks, aggregates, within)
    exprs = {name: expr for name, expr in features.items() if isinstance(expr, str)}
    return df.selectExpr(
        *(
            f"{exprs[name]} AS {name}" if name in exprs else name
            for name in output_columns
        )
    )


def build_feature_table(
    df: DataFrame, features: Features, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return only the ``keys`` and feature columns, pruning unused input columns first."""
    features = _filter_computable_features(features, df.columns)
    return add_features(select_input_columns(df, features, keys), features).selectExpr(
        *keys, *feature_names(features)
    )


def select_input_columns(
    df: DataFrame, features: Features, keep: Sequence[str]
) -> DataFrame:
    """Select the columns the features depend on, plus those in ``keep`` and the row id if present."""
    required_columns = {ROW_ID, *keep}.union(
        *map(_get_input_columns, features.values())
    )
    return df.selectExpr(*(name for name in df.columns if name in required_columns))


def feature_names(features: Features) -> list[str]:
    """Return the feature names, excluding intermediate columns."""
    return [name for name in features if not name.startswith("_")]


def is_row_wise(features: Features) -> bool:
    """Return whether all features depend only on the current row, making them cheaper to recompute than to store."""
    return not any(
        isinstance(definition, Rank | GroupStatistic)
        for definition in features.values()
    )


def select_features(features: Features, names: Iterable[str]) -> Features:
    """Return the named features and their transitive dependencies."""
    required_names = set(names)
    for name in reversed(list(features)):
        if name in required_names:
            required_names |= _get_input_columns(features[name])
    return {
        name: definition
        for name, definition in features.items()
        if name in required_names
    }


def _add_ranks_and_aggregates(
    df: DataFrame,
    ranks: Mapping[str, Rank],
    aggregates: Mapping[str, GroupStatistic],
    within: Sequence[str],
) -> DataFrame:
    population_df = df
    if ranks:
        df = df.join(build_rank_table(df, ranks, within).hint("merge"), ROW_ID, "left")
    if any(
        _get_input_columns(aggregate) & ranks.keys()
        for aggregate in aggregates.values()
    ):
        population_df = df = materialize(df)
    return GroupStatistics(population_df, aggregates, within).attach_to(df)


def _get_input_columns(definition: Definition) -> set[str]:
    match definition:
        case Rank(measure) | GroupStatistic(measure):
            return _get_input_columns(f"{measure.value} {measure.group}")
        case CompositeFeature(parts):
            return _get_input_columns(" ".join(parts))
    return set(re.findall(r"`(\w+)`", definition))


def _filter_computable_features(features: Features, columns: Iterable[str]) -> Features:
    available, computable = set(columns), {}
    for name, definition in features.items():
        if isinstance(definition, CompositeFeature):
            parts = [
                part
                for part in definition.parts
                if _get_input_columns(part) <= available
            ]
            definition = definition.combine(parts) if parts else definition
        if _get_input_columns(definition) <= available:
            computable[name] = definition
            available.add(name)
    return computable
