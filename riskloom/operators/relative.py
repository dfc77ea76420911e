"""Ranks and group statistics that compare each row with the rest of its population."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from riskloom.functions import sql
from riskloom.operators.distribution import Distribution, Measure
from riskloom.operators.frames import aggregate, union_all, with_columns
from riskloom.operators.joins import join_lookup
from riskloom.operators.partitioning import repartition_by_row_count
from riskloom.storage.scratch import materialize

ROW_ID = "_row_id"

# Number of pivoted ranks that use about as much memory as one narrow row.
_RANKS_PER_ROW = 4

QUARTILES = (0.25, 0.5, 0.75)
_MOMENT_EXPRS = {
    "mean": "mean_value",
    "std": "std_value",
    "min": "min_value",
    "max": "max_value",
}
_QUANTILE_EXPRS = {
    "p25": "quantiles[0]",
    "median": "quantiles[1]",
    "p75": "quantiles[2]",
}


@dataclass(frozen=True)
class Rank:
    """A rank defined by a SQL formula over the ``below``, ``ties`` and ``total`` counts of a row's value."""

    measure: Measure
    formula: str


@dataclass(frozen=True)
class GroupStatistic:
    """A statistic of the row's group: mean, std (sample), min, max, p25, median or p75."""

    measure: Measure
    statistic: str


def percentile_rank(value: str, group: str | None = None) -> Rank:
    """Define a percentile rank: the 1-based ascending rank, averaged over ties, divided by the number of values."""
    return Rank(Measure(f"double({value})", group), "(below + (ties + 1) / 2) / total")


def equal_size_bin(value: str, tie_breaker: str, num_bins: int) -> Rank:
    """Define the row's 0-based bin index under equal-frequency binning.

    Integer arithmetic keeps the bin edges exact. ``ntile`` would assign all remainder rows to the first bins.
    """
    sort_key = f"IF({value} IS NULL, NULL, named_struct('amount', double({value}), 'tie', {tie_breaker}))"
    ceil_div_expr = f"({num_bins} * below + total - 2) DIV greatest(total - 1, 1)"
    return Rank(Measure(sort_key), f"int(greatest({ceil_div_expr}, 1) - 1)")


def figure(statistic: str, value: str, group: str | None = None) -> GroupStatistic:
    """Define a statistic of ``value`` over the row's group, or over all rows if ``group`` is omitted."""
    return GroupStatistic(Measure(f"double({value})", group), statistic)


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique row ID and materialize, so that later passes can distinguish even exact duplicates."""
    if ROW_ID in df.columns:
        return df
    return materialize(df.withColumn(ROW_ID, monotonically_increasing_id()))


def build_rank_table(
    df: DataFrame, ranks: Mapping[str, Rank], within: Sequence[str] = ()
) -> DataFrame:
    """Compute the named ranks by row ID, for every row with at least one rank. Extra ranks add no shuffles."""
    measures = list(dict.fromkeys(rank.measure for rank in ranks.values()))
    pivot_exprs = {
        name: f"max(IF(measure = {measures.index(rank.measure)}, {rank.formula}, NULL))"
        for name, rank in ranks.items()
    }
    distribution = Distribution(df, measures, within)
    # A row's ranks come from different tasks, so pivoting before the shuffle would send each one as a full wide row.
    ranked = repartition_by_row_count(
        distribution.rank([ROW_ID]),
        [ROW_ID],
        distribution.row_count * math.ceil(len(measures) / _RANKS_PER_ROW),
    )
    return aggregate(ranked, [ROW_ID], **pivot_exprs)


class GroupStatistics:
    """Named statistics of a population, computed for all groupings at once and materialized with one row per group."""

    def __init__(
        self,
        population: DataFrame,
        statistics: Mapping[str, GroupStatistic],
        within: Sequence[str] = (),
    ):
        self._within = list(within)
        self._names_by_group: dict[str | None, list[str]] = {}
        for name, spec in statistics.items():
            self._names_by_group.setdefault(spec.measure.group, []).append(name)
        self._table = (
            materialize(self._compute(population, statistics)) if statistics else None
        )

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Add the group statistics to each row. They are null if the group is null or has no values."""
        for grouping_no, (group, names) in enumerate(self._names_by_group.items()):
            keys = [*self._within, "peer_group"] if group else self._within
            lookup = self._table.where(f"grouping_no = {grouping_no}").select(
                *keys, *names
            )
            if keys:
                keyed_df = with_columns(
                    df, {"peer_group": f"CAST({group} AS STRING)"} if group else {}
                )
                df = join_lookup(keyed_df, lookup, keys, stored=True).drop("peer_group")
            else:
                global_stats = lookup.first() or dict.fromkeys(names)
                df = with_columns(
                    df, {name: sql.double(global_stats[name]) for name in names}
                )
        return df

    def _compute(
        self, population: DataFrame, statistics: Mapping[str, GroupStatistic]
    ) -> DataFrame:
        quantile_measures = list(
            dict.fromkeys(
                spec.measure
                for spec in statistics.values()
                if spec.statistic in _QUANTILE_EXPRS
            )
        )
        moment_measures = list(
            dict.fromkeys(
                spec.measure
                for spec in statistics.values()
                if spec.measure not in quantile_measures
            )
        )
        stats_df = union_all(
            Distribution(population, subset, self._within)
            .describe(probabilities)
            .withColumn("measure", expr(f"measure + {offset}"))
            for subset, probabilities, offset in (
                (quantile_measures, QUARTILES, 0),
                (moment_measures, (), len(quantile_measures)),
            )
            if subset
        )
        measures = quantile_measures + moment_measures
        groups = list(self._names_by_group)
        stat_exprs = _MOMENT_EXPRS | _QUANTILE_EXPRS
        grouping_no = f"{sql.array(str(groups.index(measure.group)) for measure in measures)}[measure]"
        pivot_exprs = {
            name: f"max(IF(measure = {measures.index(spec.measure)}, {stat_exprs[spec.statistic]}, NULL))"
            for name, spec in statistics.items()
        }
        stats_df = with_columns(stats_df, {"grouping_no": grouping_no})
        return aggregate(
            stats_df, [*self._within, "grouping_no", "peer_group"], **pivot_exprs
        )
