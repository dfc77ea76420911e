"""Exact ranks and quantiles without sorting a whole column or group in a single task.

A window over ``state`` puts the largest state in one task, and ``percentile`` keeps a whole group in one
buffer. Instead, each measure is range-partitioned on sampled cut points into ranges of roughly equal size.
Every cut point gets its own range, so a heavily repeated value needs no sorting. Cumulative counts give the
offset of each range, and values are only sorted within a range. Sampling affects how the work is
partitioned, but never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, get, shiftleft, when
from pyspark.sql.types import DoubleType

from riskloom.functions import sql
from riskloom.operators.frames import aggregate
from riskloom.operators.joins import join_lookup
from riskloom.operators.partitioning import repartition_by_row_count
from riskloom.storage.scratch import materialize

# Tables within these limits skip range partitioning: each group is sorted in a single task.
UNCUT_ROWS = 100_000
MAX_UNPARTITIONED_VALUES = 1_000_000

# Ranges start small so that medium-sized tables use every core. At 2^12 ranges across all measures, the range size
# grows instead, because the driver holds a copy of all cut points for each binary search step. Once a range reaches
# the size that one task can comfortably sort, the number of ranges grows again.
RANGE_ROWS = 4_096
LARGE_RANGE_ROWS = 4_000_000
MIN_RANGE_BITS = 5
DEFAULT_RANGE_BITS = 12
SAMPLE_ROWS_PER_RANGE = 32

# Fusing more measures than this with the binary search makes the generated method too large to compile efficiently.
MAX_FUSED_MEASURES = 16


@dataclass(frozen=True)
class Measure:
    """SQL expressions for a value to rank or summarize and an optional grouping key.

    Rows with a null group, or with a null, NaN or infinite value, are excluded.
    """

    value: str
    group: str | None = None


class Distribution:
    """Compute ranks and summary statistics for several measures of a table in shared passes.

    All measures must have the same type. ``within`` lists non-null columns that partition the rows into
    independent populations. ``rows`` is scanned several times, so it should be materialized.
    """

    def __init__(
        self, rows: DataFrame, measures: Sequence[Measure], within: Sequence[str] = ()
    ):
        self._rows = rows
        self._measures = list(measures)
        self._within = list(within)
        self._keys = [*within, "measure", "peer_group"]

    @cached_property
    def row_count(self) -> int:
        """The number of input rows, including those with missing values."""
        return self._rows.count()

    def rank(self, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return one row per value with its rank counts and ``passthrough_cols``.

        ``measure`` is the index of the measure. Of the ``total`` values in the row's ``peer_group``,
        ``below`` are lower and ``ties`` are equal, including the row itself.
        """
        if self._is_small:
            window = f"PARTITION BY {', '.join(self._keys)} ORDER BY value"
            total = f"count(1) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
            return self._ranked(
                self._values(self._rows, passthrough_cols),
                passthrough_cols,
                window,
                "0L",
                total,
            )
        ranges = materialize(self._ranges())
        values = join_lookup(
            self.ranged_values(passthrough_cols),
            ranges,
            [*self._keys, "range_no"],
            stored=True,
        )
        # Handling cut points separately costs a second search, so only do it if one has more rows than an average range.
        if ranges.where(
            f"range_no % 2 = 1 AND range_size > {self.row_count >> self._range_bits}"
        ).isEmpty():
            return self._ranked_in_ranges(values, passthrough_cols)
        # A cut point's rank follows from the counts alone, so low-cardinality measures are never shuffled here.
        cut_point_ranks = values.where("range_no % 2 = 1").select(
            *self._keys, *passthrough_cols, "range_start", "range_size", "total"
        )
        return self._ranked_in_ranges(
            values.where("range_no % 2 = 0"), passthrough_cols
        ).union(cut_point_ranks)

    def describe(self, probabilities: Sequence[float] = ()) -> DataFrame:
        """Return summary statistics for each ``measure`` and non-empty ``peer_group``.

        The statistics are ``value_count``, ``mean_value``, ``std_value`` (sample), ``min_value``, ``max_value``
        and ``quantiles``: one per probability ``p``, linearly interpolated at position ``p * (count - 1)``.
        """
        if probabilities and not self._is_small:
            stats = self._describe_by_ranges(probabilities)
        else:
            quantiles = (
                f"percentile(value, {sql.array(map(sql.double, probabilities))})"
                if probabilities
                else "NULL"
            )
            stats = aggregate(
                self._values(self._rows),
                self._keys,
                value_count="count(1)",
                mean_value="avg(value)",
                std_value="stddev_samp(value)",
                min_value="min(value)",
                max_value="max(value)",
                quantiles=f"CAST({quantiles} AS ARRAY<DOUBLE>)",
            )
        # Rounding error must not give a constant column a nonzero standard deviation, which z-scores would divide by.
        return stats.selectExpr(
            *self._keys,
            "value_count",
            "IF(min_value = max_value, min_value, mean_value) AS mean_value",
            "IF(min_value = max_value AND value_count > 1, 0D, std_value) AS std_value",
            "min_value",
            "max_value",
            "quantiles",
        )

    def ranged_values(self, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per ``value`` with an order-preserving ``range_no``: odd for cut points, otherwise even."""
        values = self._values(self._rows, passthrough_cols)
        if self._is_small:
            return values.selectExpr("*", "0 AS range_no")
        cut_points = self._cut_points.scalar()
        slot = col("slot")
        value = col("value")
        search_df = values.selectExpr(
            "*", f"shiftleft(measure, {self._range_bits}) AS slot"
        )
        # Lower-bound binary search over the cut points, one bit per step, unrolled to stay within codegen.
        for bit in (1 << shift for shift in reversed(range(self._range_bits))):
            is_lower = get(cut_points, slot.bitwiseOR(bit - 1)) < value
            search_df = search_df.withColumn(
                "slot", when(is_lower, slot.bitwiseOR(bit)).otherwise(slot)
            )
        range_no = shiftleft(slot, 1).bitwiseOR(
            get(cut_points, slot).eqNullSafe(value).cast("int")
        )
        # The generator blocks predicate pushdown. A filter pushed through the search would triple in size at every step.
        return search_df.withColumn("range_no", explode(array(range_no))).drop("slot")

    @property
    def _cell_count(self) -> int:
        return self.row_count * len(self._measures)

    @property
    def _is_small(self) -> bool:
        return (
            self.row_count <= UNCUT_ROWS
            and self._cell_count <= MAX_UNPARTITIONED_VALUES
        )

    @property
    def _range_bits(self) -> int:
        bit_budget = DEFAULT_RANGE_BITS - (len(self._measures) - 1).bit_length()
        small_range_bits = min((self.row_count // RANGE_ROWS).bit_length(), bit_budget)
        return max(
            MIN_RANGE_BITS,
            small_range_bits,
            (self.row_count // LARGE_RANGE_ROWS).bit_length(),
        )

    def _ranked_in_ranges(
        self, values: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        partition_cols = ["range_no", *self._keys]
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY value"
        return self._ranked(
            repartition_by_row_count(values, partition_cols, self._cell_count),
            passthrough_cols,
            window,
            "range_start",
            "total",
        )

    def _ranked(
        self,
        values: DataFrame,
        passthrough_cols: Sequence[str],
        window: str,
        start: str,
        total: str,
    ) -> DataFrame:
        rank_exprs = (
            f"rank() OVER ({window}) - 1 AS lower",
            f"count(1) OVER ({window}) AS up_to",
        )
        ranked = values.selectExpr(
            *self._keys,
            *passthrough_cols,
            *rank_exprs,
            f"{start} AS start",
            f"{total} AS total",
        )
        return ranked.selectExpr(
            *self._keys,
            *passthrough_cols,
            "start + lower AS below",
            "up_to - lower AS ties",
            "total",
        )

    def _values(
        self, rows: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot ``rows`` into one row per input row and measure."""
        groups = list(
            dict.fromkeys(measure.group for measure in self._measures if measure.group)
        )
        when_clauses = " ".join(
            f"WHEN {index} THEN group_{groups.index(measure.group)}"
            for index, measure in enumerate(self._measures)
            if measure.group
        )
        values_expr = sql.array(measure.value for measure in self._measures)
        if len(self._measures) > MAX_FUSED_MEASURES:
            # The identity lambda excludes this projection from whole-stage codegen.
            values_expr = f"transform({values_expr}, value -> value)"
        packed = rows.selectExpr(
            *self._within,
            *passthrough_cols,
            *(
                f"CAST({group} AS STRING) AS group_{index}"
                for index, group in enumerate(groups)
            ),
            f"{values_expr} AS measured",
        )
        # With a non-outer generator, Spark would infer a filter that builds the array a second time.
        unpivoted = packed.selectExpr(
            "*", "posexplode_outer(measured) AS (measure, value)"
        )
        peer_group = f"CASE measure {when_clauses} ELSE '' END" if groups else "''"
        values = unpivoted.selectExpr(
            *self._within,
            *passthrough_cols,
            "measure",
            f"{peer_group} AS peer_group",
            "value",
        )
        is_double = isinstance(values.schema["value"].dataType, DoubleType)
        has_value = "abs(value) < double('inf')" if is_double else "value IS NOT NULL"
        return values.where(f"{has_value} AND peer_group IS NOT NULL")

    @cached_property
    def _cut_points(self) -> DataFrame:
        """A single array with ``2 ** range_bits`` slots per measure, holding its sorted cut points padded with nulls.

        The array length is bounded by the largest of 4,096, 32 per measure, and one per two million values.
        """
        num_slots = 1 << self._range_bits
        sample = self._rows.sample(
            min(1.0, num_slots * SAMPLE_ROWS_PER_RANGE / self.row_count), seed=0
        )
        sorted_samples = aggregate(
            self._values(sample), ["measure"], sampled="sort_array(collect_list(value))"
        )
        quantiles_expr = f"transform(sequence(1L, {num_slots - 1}), i -> sampled[i * size(sampled) DIV {num_slots}])"
        cuts_per_measure = sorted_samples.selectExpr(
            "measure", f"array_distinct({quantiles_expr}) AS cuts"
        )
        cuts_map_df = aggregate(
            cuts_per_measure, [], cuts="map_from_entries(collect_list((measure, cuts)))"
        )
        ordered_expr = f"transform(sequence(0, {len(self._measures) - 1}), measure -> try_element_at(cuts, measure))"
        padded_expr = f"transform({ordered_expr}, own -> transform(sequence(0, {num_slots - 1}), i -> get(own, i)))"
        return materialize(cuts_map_df.selectExpr(f"flatten({padded_expr}) AS cuts"))

    def _ranges(self, **agg_exprs: str) -> DataFrame:
        """Return one row per group and range with the range's size and start offset, and the group's total count."""
        ranges = aggregate(
            self.ranged_values(),
            [*self._keys, "range_no"],
            range_size="count(1)",
            **agg_exprs,
        )
        partition_clause = f"PARTITION BY {', '.join(self._keys)}"
        return ranges.selectExpr(
            "*",
            f"sum(range_size) OVER ({partition_clause} ORDER BY range_no) - range_size AS range_start",
            f"sum(range_size) OVER ({partition_clause}) AS total",
        )

    def _describe_by_ranges(self, probabilities: Sequence[float]) -> DataFrame:
        """Combine per-range moments and compute quantiles, shuffling only the ranges that contain one."""
        keys = ", ".join(self._keys)
        ranges = self._ranges(
            mean="avg(value)",
            variance="var_pop(value)",
            low="min(value)",
            high="max(value)",
        )
        ranges = materialize(
            ranges.selectExpr(
                "*",
                f"sum(mean * range_size) OVER (PARTITION BY {keys}) / total AS centre",
            )
        )
        sum_of_squares = "sum(range_size * (variance + pow(mean - centre, 2)))"
        moments = aggregate(
            ranges,
            self._keys,
            value_count="max(total)",
            mean_value="max(centre)",
            std_value=f"sqrt(try_divide({sum_of_squares}, max(total) - 1))",
            min_value="min(low)",
            max_value="max(high)",
        )

        positions = [
            f"({sql.double(probability)} * (total - 1))"
            for probability in probabilities
        ]
        contains_position = " OR ".join(
            f"(ceil({position}) >= range_start AND floor({position}) < range_start + range_size)"
            for position in positions
        )
        target_ranges = ranges.where(contains_position).select(
            *self._keys, "range_no", "range_start", "total"
        )
        candidates = join_lookup(
            self.ranged_values(), target_ranges, [*self._keys, "range_no"], "inner"
        )
        value_counts = aggregate(
            candidates, [*target_ranges.columns, "value"], ties="count(1)"
        )
        cumulative_count = (
            f"sum(ties) OVER (PARTITION BY {keys}, range_no ORDER BY value)"
        )
        ranked = value_counts.selectExpr(
            "*", f"range_start + {cumulative_count} - ties AS below"
        )
        quantiles = aggregate(
            ranked, self._keys, quantiles=sql.array(map(_interpolation_expr, positions))
        )
        return moments.join(quantiles, self._keys)


class HashDistribution(Distribution):
    """A distribution whose measures are 64-bit hashes of distinct keys.

    Hashes are uniformly distributed, so their leading bits determine the range and the driver holds no cut points.
    """

    def ranged_values(self, passthrough_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per ``value`` with an order-preserving ``range_no`` that is always even."""
        range_no = f"int(2 * shiftright(value, {64 - self._range_bits}))"
        return self._values(self._rows, passthrough_cols).selectExpr(
            "*", f"{range_no} AS range_no"
        )


def describe_columns(
    rows: DataFrame, probabilities: Mapping[str, float]
) -> dict[str, dict]:
    """Return the ``describe`` statistics and the named quantiles for every column of a numeric table.

    A column without values has a count of 0, and ``None`` for all other statistics.
    """
    if not rows.columns:
        return {}
    measures = [Measure(f"double({sql.quote(name)})") for name in rows.columns]
    stat_names = ("value_count", "mean_value", "std_value", "min_value", "max_value")
    stats_by_column = {
        name: dict.fromkeys([*stat_names, *probabilities]) | {"value_count": 0}
        for name in rows.columns
    }
    for row in (
        Distribution(rows, measures).describe(list(probabilities.values())).collect()
    ):
        stats = {name: row[name] for name in stat_names} | dict(
            zip(probabilities, row.quantiles or ())
        )
        stats_by_column[rows.columns[row.measure]] = stats
    return stats_by_column


def _interpolation_expr(position: str) -> str:
    lower, upper = (
        f"max(IF(below <= {round_fn}({position}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
