"""Level-to-code lookups for both low- and high-cardinality categorical columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.functions import sql
from riskloom.functions.categories import level
from riskloom.operators.frames import with_columns
from riskloom.operators.joins import join_lookup
from riskloom.storage.scratch import materialize
from riskloom.storage.store import Store

# Up to this many levels, a map literal lookup is cheaper than joining wide rows to a lookup table.
MAX_INLINE_LEVELS = 300


@dataclass(frozen=True)
class CategoryCodes:
    """Level-to-code mappings: ``inline`` for low-cardinality columns, and in ``table`` for the ``joined`` columns."""

    inline: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    joined: Sequence[str] = ()
    table: DataFrame | None = None

    @classmethod
    def of(cls, codes_df: DataFrame, level_counts: Mapping[str, int]) -> Self:
        """Build the mappings from ``column_name``, ``level`` and ``code`` rows and each column's cardinality."""
        joined_columns = [
            name for name, count in level_counts.items() if count > MAX_INLINE_LEVELS
        ]
        inline_codes = {name: {} for name in level_counts if name not in joined_columns}
        codes_df = materialize(codes_df) if joined_columns else codes_df
        if inline_codes:
            for row in codes_df.where(
                col("column_name").isin(list(inline_codes))
            ).collect():
                inline_codes[row.column_name][row.level] = row.code
        return cls(inline_codes, joined_columns, codes_df if joined_columns else None)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace the levels in each mapped column with their codes as doubles; unmapped levels become null."""
        columns = rows.columns
        code_exprs = {
            name: _inline_code_expr(name, codes)
            for name, codes in self.inline.items()
            if name in columns
        }
        joined_columns = dict(
            enumerate(name for name in self.joined if name in columns)
        )
        rows = with_columns(
            rows,
            {
                f"_level_{index}": level(sql.quote(name))
                for index, name in joined_columns.items()
            },
        )
        for index, name in joined_columns.items():
            lookup_df = self.table.where(f"column_name = {sql.text(name)}")
            lookup_df = lookup_df.selectExpr(
                f"level AS _level_{index}", f"double(code) AS _code_{index}"
            )
            rows = join_lookup(rows, lookup_df, [f"_level_{index}"], stored=True)
            code_exprs[name] = f"_code_{index}"
        return rows.selectExpr(
            *(
                f"{code_exprs.get(name, sql.quote(name))} AS {sql.quote(name)}"
                for name in columns
            )
        )

    def save(self, store: Store) -> None:
        """Save all mappings to ``store``."""
        if self.joined:
            store.write_table("joined_codes", self.table)
        store.write_document("codes", {"inline": self.inline, "joined": self.joined})

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the mappings written by ``save``."""
        codes = store.read_document("codes")
        return cls(
            **codes, table=store.read_table("joined_codes") if codes["joined"] else None
        )


def _inline_code_expr(column: str, codes: Mapping[str, float]) -> str:
    entries = ", ".join(
        f"{sql.text(level_name)}, {code!r}D" for level_name, code in codes.items()
    )
    return (
        f"try_element_at(map({entries}), {level(sql.quote(column))})"
        if codes
        else sql.double(None)
    )
