"""Simple, unsupervised preprocessing: impute and scale numeric columns, and one-hot encode categorical ones.

A categorical column can have millions of levels, so the indicators are kept in a DataFrame and the output is sparse.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.functions.categories import level
from riskloom.operators.frames import with_columns
from riskloom.preprocessing.codes import CategoryCodes
from riskloom.preprocessing.levels import LevelCounts
from riskloom.preprocessing.preprocessor import (
    Preprocessor,
    get_candidate_columns,
    get_numeric_columns,
)
from riskloom.session import create_summary_table
from riskloom.sources.catalog import LABEL
from riskloom.storage.scratch import materialize
from riskloom.storage.store import Store


@dataclass(frozen=True)
class SimplePreprocessor:
    """Outputs the numeric features, then each categorical column's levels by Unicode code point, dropping the first.

    ``positions`` maps a level to its index among all ``width`` features, and ``names`` has one row per feature.
    """

    scaler: Preprocessor
    categories: Sequence[str]
    positions: CategoryCodes
    names: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Fit on materialized training data. Labels are ignored if present."""
        numeric_cols = get_numeric_columns(df)
        categorical_cols = [
            name for name in get_candidate_columns(df) if name not in numeric_cols
        ]
        scaler = Preprocessor.fit(df, numeric_cols)
        name_records = [
            {"feature_position": i, "feature": name}
            for i, name in enumerate(scaler.feature_names)
        ]
        names_df = create_summary_table(
            df.sparkSession, name_records, "feature_position bigint, feature string"
        )
        if not categorical_cols:
            return cls(
                scaler, categorical_cols, CategoryCodes(), names_df, len(numeric_cols)
            )

        levels = LevelCounts.count(with_columns(df, {LABEL: "0"}), categorical_cols)
        *offsets, width = accumulate(
            (max(count - 1, 0) for count in levels.level_counts.values()),
            initial=len(numeric_cols),
        )
        when_clauses = " ".join(
            f"WHEN {sql.text(name)} THEN {offset}L"
            for name, offset in zip(categorical_cols, offsets)
        )
        indicators_df = levels.positions(categorical_cols).where("code > 0")
        indicators_df = materialize(
            with_columns(
                indicators_df,
                {"code": f"CASE column_name {when_clauses} END + code - 1"},
            )
        )
        names_df = names_df.union(
            indicators_df.selectExpr(
                "code", _indicator_name_expr("column_name", "level")
            )
        )
        return cls(
            scaler,
            categorical_cols,
            CategoryCodes.of(indicators_df, levels.level_counts),
            names_df,
            width,
        )

    def cells(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``feature``, ``feature_position`` and ``feature_value`` per numeric feature and active indicator."""
        return self._with_entries(df, keep).selectExpr(*keep, "inline(entries)")

    def vectors(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Encode each row as a sparse ``features`` vector, which ``Examples.of_vectors`` passes to the learners."""
        fields = f"'type', 0, 'size', {self.width}, 'indices', entries.feature_position, 'values', entries.feature_value"
        # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
        vector_json = expr(f"to_json(named_struct('vector', named_struct({fields})))")
        vector = from_json(vector_json, StructType().add("vector", VectorUDT()))[
            "vector"
        ]
        return self._with_entries(df, keep).select(*keep, vector.alias("features"))

    def save(self, store: Store) -> None:
        """Save the fitted state and the ordered feature names."""
        self.scaler.save(store / "numeric")
        self.positions.save(store / "categorical")
        store.write_table("feature_names", self.names)
        store.write_document(
            "layout", {"categories": self.categories, "width": self.width}
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a preprocessor written by ``save``."""
        layout = store.read_document("layout")
        scaler = Preprocessor.load(store / "numeric")
        positions = CategoryCodes.load(store / "categorical")
        return cls(
            scaler,
            layout["categories"],
            positions,
            store.read_table("feature_names"),
            layout["width"],
        )

    def _with_entries(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Build the sparse ``entries`` array. Missing columns yield 0 if numeric and no indicator if categorical."""
        categorical_cols = [name for name in self.categories if name in df.columns]
        name_exprs = {
            f"_name_{index}": _indicator_name_expr(
                sql.text(name), level(sql.quote(name))
            )
            for index, name in enumerate(categorical_cols)
        }
        entries = [
            *(
                (
                    sql.text(feature.name),
                    position,
                    feature.formula if feature.column in df.columns else "0D",
                )
                for position, feature in enumerate(self.scaler.features)
            ),
            *(
                (name_col, sql.quote(name), "1D")
                for name_col, name in zip(name_exprs, categorical_cols)
            ),
        ]
        array_expr = sql.array(
            f"named_struct('feature', {name}, 'feature_position', bigint({position}), 'feature_value', {value})"
            for name, position, value in entries
        )
        encoded_df = self.positions.apply(with_columns(df, name_exprs))
        return encoded_df.selectExpr(
            *keep,
            f"filter({array_expr}, entry -> entry.feature_position IS NOT NULL) AS entries",
        )


def _indicator_name_expr(column_expr: str, level_expr: str) -> str:
    return f"concat('cat__', {column_expr}, '_', {level_expr})"
