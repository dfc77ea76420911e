"""The full preprocessing pipeline, which is fitted once on training data, saved, and applied to later batches."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from riskloom.functions import sql
from riskloom.functions.categories import level
from riskloom.functions.parsing import finite_or_null
from riskloom.operators.distribution import describe_columns
from riskloom.operators.frames import union_all
from riskloom.operators.relative import ROW_ID
from riskloom.operators.splits import SPLIT_COLUMNS
from riskloom.preprocessing.codes import CategoryCodes
from riskloom.preprocessing.levels import KNOWN_ORDERS, LevelCounts, choose_encoding
from riskloom.preprocessing.matrix import FeatureMatrix, get_feature_columns
from riskloom.session import run_in_parallel
from riskloom.sources.catalog import IDS_AND_LABEL
from riskloom.storage.store import Store


@dataclass(frozen=True)
class EncodedFeature:
    """Parameters for encoding one feature from an input column. ``fill`` replaces missing values and unseen levels."""

    name: str
    column: str
    encoding: str
    fill: float = 0.0
    mean: float = 0.0
    scale: float = 1.0
    level: str | None = None

    @property
    def formula(self) -> str:
        """The SQL expression for the feature. Assumes that category codes have already been applied."""
        column = sql.quote(self.column)
        if self.encoding == "onehot":
            return f"IF({level(column)} = {sql.text(self.level)}, 1D, 0D)"
        if self.encoding != "numeric":
            return f"coalesce({column}, {sql.double(self.fill)})"
        imputed = (
            f"coalesce({finite_or_null(f'double({column})')}, {sql.double(self.fill)})"
        )
        return f"({imputed} - {sql.double(self.mean)}) / {sql.double(self.scale)}"


@dataclass(frozen=True)
class Preprocessor:
    """Median imputation and standardization for numeric columns, and a suitable encoder for each categorical one."""

    features: Sequence[EncodedFeature]
    codes: CategoryCodes

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        *,
        use_label: bool = True,
    ) -> Self:
        """Fit on materialized, labelled training data, using all candidate columns by default.

        If ``use_label`` is false, frequency encoding replaces target encoding. This prevents a fold's labels from
        leaking into its own features when the data is later used for cross-validation.
        """
        columns = get_candidate_columns(df) if columns is None else columns
        numeric_cols = get_numeric_columns(df, columns)
        categorical_cols = [name for name in columns if name not in numeric_cols]
        scaled, (encoded, codes) = run_in_parallel(
            df.sparkSession,
            lambda: _fit_numeric(df, numeric_cols),
            lambda: _fit_categorical(df, categorical_cols, use_label),
        )
        return cls(
            sorted(
                [*scaled, *encoded], key=lambda feature: columns.index(feature.column)
            ),
            codes,
        )

    @property
    def columns(self) -> list[str]:
        """The distinct input columns, in feature order."""
        return list(dict.fromkeys(feature.column for feature in self.features))

    @property
    def feature_names(self) -> list[str]:
        """The names of the encoded features, in order."""
        return [feature.name for feature in self.features]

    def transform(self, df: DataFrame, keep: Sequence[str]) -> FeatureMatrix:
        """Encode a batch, passing through the ``keep`` columns. Features whose input column is missing are 0."""
        input_cols = set(df.columns)
        feature_exprs = (
            f"{feature.formula if feature.column in input_cols else '0D'} AS {column}"
            for feature, column in zip(
                self.features, get_feature_columns(self.feature_names)
            )
        )
        return FeatureMatrix(
            self.codes.apply(df).selectExpr(*keep, *feature_exprs), self.feature_names
        )

    def save(self, store: Store) -> None:
        """Save the fitted state that ``transform`` needs, preserving feature order."""
        self.codes.save(store)
        store.write_document("features", [asdict(feature) for feature in self.features])

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a preprocessor written by ``save``."""
        features = [
            EncodedFeature(**fields) for fields in store.read_document("features")
        ]
        return cls(features, CategoryCodes.load(store))


def get_candidate_columns(df: DataFrame) -> list[str]:
    """Return all columns except the ID, label and split columns."""
    return [
        name
        for name in df.columns
        if name not in (*IDS_AND_LABEL, *SPLIT_COLUMNS, ROW_ID)
    ]


def get_numeric_columns(
    df: DataFrame, candidates: Sequence[str] | None = None
) -> list[str]:
    """Return the candidate columns with a numeric type. All others are treated as categorical."""
    candidates = get_candidate_columns(df) if candidates is None else candidates
    return [
        name for name in candidates if isinstance(df.schema[name].dataType, NumericType)
    ]


def _fit_numeric(df: DataFrame, columns: Sequence[str]) -> list[EncodedFeature]:
    row_count = df.count()
    column_stats = describe_columns(
        df.selectExpr(*map(sql.quote, columns)), {"median": 0.5}
    )
    return [
        _build_scaled_feature(name, column_stats[name], row_count) for name in columns
    ]


def _build_scaled_feature(
    column: str, stats: Mapping, row_count: int
) -> EncodedFeature:
    """Derive the imputed column's mean and standard deviation from its observed values' statistics to save a pass."""
    n_observed = stats["value_count"]
    median = stats["median"] or 0.0
    mean, scale = median, 1.0
    if stats["min_value"] != stats["max_value"]:
        delta = stats["mean_value"] - median
        mean += delta * n_observed / row_count
        within_group_std = stats["std_value"] * math.sqrt((n_observed - 1) / row_count)
        scale = math.hypot(
            within_group_std,
            delta * math.sqrt(n_observed * (row_count - n_observed)) / row_count,
        )
    return EncodedFeature(
        f"num__{column}", column, "numeric", median, mean, scale or 1.0
    )


def _fit_categorical(
    df: DataFrame, columns: Sequence[str], use_label: bool
) -> tuple[list[EncodedFeature], CategoryCodes]:
    if not columns:
        return [], CategoryCodes()
    levels = LevelCounts.count(df, columns)
    by_encoding = {"ordinal": [], "onehot": [], "target": [], "frequency": []}
    for name in columns:
        encoding = choose_encoding(name, levels.level_counts[name])
        by_encoding[
            "frequency" if encoding == "target" and not use_label else encoding
        ].append(name)
    code_dfs = [
        levels.default_rates(by_encoding["target"]),
        levels.shares(by_encoding["frequency"]),
    ]
    if by_encoding["ordinal"]:
        code_dfs.append(levels.positions(by_encoding["ordinal"], KNOWN_ORDERS))
    cardinalities = {
        name: count
        for name, count in levels.level_counts.items()
        if name not in by_encoding["onehot"]
    }
    return list(_iter_categorical_features(levels, by_encoding)), CategoryCodes.of(
        union_all(code_dfs), cardinalities
    )


def _iter_categorical_features(
    levels: LevelCounts, by_encoding: Mapping[str, list[str]]
) -> Iterator[EncodedFeature]:
    for name in by_encoding["ordinal"]:
        yield EncodedFeature(f"ord_{name}__{name}", name, "ordinal", fill=-1.0)
    for name, onehot_levels in levels.indicator_levels(by_encoding["onehot"]).items():
        for value in onehot_levels:
            yield EncodedFeature(
                f"cat_onehot__{name}_{value}", name, "onehot", level=value
            )
    for name in by_encoding["target"]:
        yield EncodedFeature(
            f"cat_target__{name}", name, "target", fill=levels.default_rate
        )
    for name in by_encoding["frequency"]:
        yield EncodedFeature(f"cat_freq__{name}", name, "frequency")
