"""The encoded feature matrix, and its alignment with the features that a saved model expects."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, count
from typing import Self

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.storage.store import Store

# Characters that other tools reject in feature names: brackets, quotes, slashes and whitespace.
_UNSAFE_CHARS_PATTERN = re.compile(r"""[\[\]{}"'\\/\s_]+""")


def sanitize_names(names: Sequence[str]) -> list[str]:
    """Replace unsafe characters in names. Duplicates get the first unused numeric suffix."""
    base_names = (
        _UNSAFE_CHARS_PATTERN.sub("_", name).strip("_") or f"feature_{i}"
        for i, name in enumerate(names)
    )
    return _make_unique(base_names, str)


def get_feature_columns(names: Sequence[str]) -> list[str]:
    """Convert feature names to case-insensitively unique column names made of ASCII word characters."""
    return _make_unique(
        (re.sub(r"\W", "_", name, flags=re.ASCII) for name in names), str.lower
    )


def _make_unique(
    base_names: Iterable[str], key_func: Callable[[str], str]
) -> list[str]:
    seen: dict[str, str] = {}
    for base_name in base_names:
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(1))
        )
        unique_name = next(
            candidate for candidate in candidates if key_func(candidate) not in seen
        )
        seen[key_func(unique_name)] = unique_name
    return list(seen.values())


@dataclass(frozen=True)
class FeatureMatrix:
    """A DataFrame with one double column per feature, named by ``get_feature_columns``, plus any keys and labels."""

    rows: DataFrame
    feature_names: Sequence[str]

    @cached_property
    def _columns(self) -> dict[str, str]:
        return dict(zip(self.feature_names, get_feature_columns(self.feature_names)))

    def where(self, condition: str) -> Self:
        """Return the matrix filtered by a SQL condition."""
        return replace(self, rows=self.rows.where(condition))

    def value(self, name: str) -> str:
        """Return the SQL expression for a feature, or a literal 0 if the feature is missing."""
        return self._columns.get(name, "0D")

    def aligned(self, expected: Sequence[str]) -> str:
        """Return a SQL expression for an array of exactly the expected features, in order."""
        return (
            sql.array(map(self.value, expected))
            if expected
            else "CAST(array() AS ARRAY<DOUBLE>)"
        )

    def alignment(self, expected: Sequence[str]) -> dict[str, list[str]]:
        """Report which features ``aligned`` fills with 0 and which it drops."""
        return {
            "filled": [name for name in expected if name not in self._columns],
            "dropped": [name for name in self.feature_names if name not in expected],
        }

    def cells(
        self, keys: Sequence[str], expected: Sequence[str] | None = None
    ) -> DataFrame:
        """Unpivot to long format, with the keys, ``list_position``, ``feature`` and ``feature_value`` as columns."""
        expected = self.feature_names if expected is None else expected
        exploded_df = self.rows.selectExpr(
            *keys, f"posexplode({self.aligned(expected)}) AS (list_position, value)"
        )
        return exploded_df.selectExpr(
            *keys,
            "list_position",
            f"{name_at_position_expr(expected)} AS feature",
            "value AS feature_value",
        )

    def save(self, store: Store) -> Self:
        """Write the rows, partitioned by split, and the ordered feature names. Return the matrix as read back."""
        saved_df = store.write_table("matrix", self.rows, partition_by=["split_name"])
        store.write_document("feature_names", list(self.feature_names))
        return replace(self, rows=saved_df)

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load a matrix written by ``save``."""
        return cls(store.read_table("matrix"), store.read_document("feature_names"))


def name_at_position_expr(names: Sequence[str]) -> str:
    """Return a SQL expression that looks up the name at index ``list_position``."""
    return f"string({sql.array(map(sql.text, names))}[list_position])"
