"""Unpivot the columns of several tables into one long-format DataFrame, so that a single job can profile them all."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.parsing import finite_or_null
from riskloom.operators.frames import aggregate, union_all


@dataclass(frozen=True)
class SourceColumn:
    """A column of a source dataset."""

    dataset: str
    name: str
    data_type: str

    @property
    def kind(self) -> str:
        """``categorical`` for string columns, even if they contain numbers, and ``numeric`` for all other types."""
        return "categorical" if self.data_type == "string" else "numeric"

    @property
    def value(self) -> str:
        """The SQL expression for the value. For doubles, NaN and infinities become null and -0.0 becomes 0.0."""
        return (
            f"{finite_or_null(sql.quote(self.name))} + 0D"
            if self.data_type == "double"
            else sql.quote(self.name)
        )


@dataclass(frozen=True)
class ColumnSet:
    """A selection of columns across tables. In long-format output, ``column_no`` is the index into ``columns``."""

    tables: Mapping[str, DataFrame]
    columns: Sequence[SourceColumn]

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Self:
        """Select all columns of ``tables``, which is keyed by dataset name."""
        return cls(
            tables,
            [
                SourceColumn(name, *field)
                for name, df in tables.items()
                for field in df.dtypes
            ],
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return next(iter(self.tables.values())).sparkSession

    def where(self, keep: Callable[[SourceColumn], bool]) -> Self:
        """Filter the columns by the ``keep`` predicate."""
        return replace(self, columns=list(filter(keep, self.columns)))

    def of_kind(self, kind: str) -> Self:
        """Select either the ``numeric`` or the ``categorical`` columns."""
        return self.where(lambda column: column.kind == kind)

    def values(self, convert: Callable[[str], str] = str) -> DataFrame:
        """Unpivot to one (``column_no``, ``value``) row per cell. ``convert`` casts the values to a common type."""
        dfs = []
        for dataset in dict.fromkeys(column.dataset for column in self.columns):
            indices = [
                index
                for index, column in enumerate(self.columns)
                if column.dataset == dataset
            ]
            array_expr = sql.array(
                convert(self.columns[index].value) for index in indices
            )
            melted_df = self.tables[dataset].selectExpr(
                f"posexplode({array_expr}) AS (place, value)"
            )
            dfs.append(
                melted_df.selectExpr(f"place + {indices[0]} AS column_no", "value")
            )
        empty_query = "SELECT 0 AS column_no, string(NULL) AS value LIMIT 0"
        return union_all(dfs) if dfs else self.spark.sql(empty_query)

    def tally(self) -> DataFrame:
        """Return the ``value_count`` of each distinct value per column, including null. Columns must share a type."""
        return aggregate(self.values(), ["column_no", "value"], value_count="count(1)")

    def summarize(
        self, long_df: DataFrame, default: object = 0, **agg_exprs: str
    ) -> list[dict]:
        """Aggregate a long-format DataFrame into one record per column, using ``default`` for columns with no rows."""
        by_index = {
            row.column_no: row
            for row in aggregate(long_df, ["column_no"], **agg_exprs).collect()
        }
        return [
            {
                "dataset": column.dataset,
                "column_name": column.name,
                "column_kind": column.kind,
            }
            | {
                name: by_index[index][name] if index in by_index else default
                for name in agg_exprs
            }
            for index, column in enumerate(self.columns)
        ]

    def names(self) -> list[str]:
        """Return SQL expressions that resolve ``column_no`` to ``dataset`` and ``column_name``."""
        return [
            f"string({sql.array(sql.text(column.dataset) for column in self.columns)}[column_no]) AS dataset",
            f"string({sql.array(sql.text(column.name) for column in self.columns)}[column_no]) AS column_name",
        ]
