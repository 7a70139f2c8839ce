"""Per-group statistics with handling for data skew.

A race has about ten rows and a horse a few dozen, so window functions after a single shuffle are
the best plan. But a placeholder name or a repeated race id can cover a third of the table, and a
window would send all those rows to one task. :class:`Grouping` detects these hot groups first and
runs the same steps with one of two strategies: :class:`WholeGroups` for regular groups, and
:class:`SplitGroups`, which uses only aggregations, joins and range partitioning, for hot groups.
Each row is processed by exactly one strategy, and both produce the same result::

    def add_prize_share(rows, race):
        rows = race.totals(rows, {"purse": F.sum("prize")})
        return rows.withColumn("share", F.col("prize") / F.col("purse"))

    Grouping.of(runners_df, "race_id").apply(runners_df, add_prize_share)
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.concurrency import map_concurrently
from formbook.functions.numeric import ColumnOrName, column
from formbook.operators import ordering
from formbook.operators.joins import lookup
from formbook.operators.ordering import Measures, group_measures_by_context
from formbook.operators.reshape import typed_array, explode_with_position
from formbook.sources.small import broadcast_if_small, sized
from formbook.sources.workspace import checkpoint, materialize

HOT_GROUP_SETTING = "spark.formbook.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 100_000

# Above this limit, stop tracking individual hot groups and treat every group as hot.
_MAX_HOT_GROUPS = 10_000
_SAMPLED_ROWS_PER_HOT_GROUP = 100
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Groups(ABC):
    """Operations a step can run on rows grouped by ``keys``. Each method adds named columns."""

    keys: tuple[str, ...]

    @abstractmethod
    def totals(self, rows: DataFrame, aggregates: Measures) -> DataFrame:
        """Add aggregates over the whole group, such as ``F.avg("speed")``."""

    @abstractmethod
    def percentiles(
        self, rows: DataFrame, values: Mapping[str, ColumnOrName]
    ) -> DataFrame:
        """Add percentile ranks: ascending rank (averaged for ties) divided by the non-null count. Nulls stay null."""

    @abstractmethod
    def median(self, rows: DataFrame, value: ColumnOrName, name: str) -> DataFrame:
        """Add the exact median of the group's non-null values."""

    @abstractmethod
    def numbered(
        self, rows: DataFrame, order_by: Sequence[ColumnOrName], name: str
    ) -> DataFrame:
        """Add a 1-based row number within the group, sorted by ``order_by``."""

    @abstractmethod
    def previous(
        self,
        rows: DataFrame,
        order_by: Sequence[ColumnOrName],
        value: ColumnOrName,
        names: Sequence[str],
    ) -> DataFrame:
        """Add one lag of ``value`` per entry in ``names``, at offsets 1, 2 and so on."""

    @abstractmethod
    def running_sums(
        self, rows: DataFrame, order_by: Sequence[ColumnOrName], sums: Measures
    ) -> DataFrame:
        """Add cumulative sums up to and including the current row. ``order_by`` must have no ties."""

    @abstractmethod
    def sums_to_date(self, rows: DataFrame, time: str, sums: Measures) -> DataFrame:
        """Add sums over all rows with ``time`` at or before the current row's. Null times sort last."""

    @abstractmethod
    def max_before(
        self, rows: DataFrame, time: str, values: Mapping[str, Column]
    ) -> DataFrame:
        """Add maxima over rows with a strictly earlier integer ``time``. Null times are ignored."""


class WholeGroups(Groups):
    """Window function implementation. Each group is processed by a single task."""

    def totals(self, rows, aggregates):
        measures_by_context = group_measures_by_context(aggregates)
        for context, measures in measures_by_context.items():
            # Order by the remaining columns of a longer context so both windows share one sort.
            longest_context = max(
                (
                    other
                    for other in measures_by_context
                    if other[: len(context)] == context
                ),
                key=len,
            )
            window = self._in_order(
                longest_context[len(context) :], context
            ).rowsBetween(*_ALL_ROWS)
            rows = rows.withColumns(
                {name: aggregate.over(window) for name, aggregate in measures.items()}
            )
        return rows

    def percentiles(self, rows, values):
        return rows.withColumns(
            {name: self._percentile(column(value)) for name, value in values.items()}
        )

    def median(self, rows, value, name):
        return self.totals(rows, {name: F.median(value)})

    def numbered(self, rows, order_by, name):
        return rows.withColumn(
            name, F.row_number().over(self._in_order(order_by)).cast("bigint")
        )

    def previous(self, rows, order_by, value, names):
        window = self._in_order(order_by)
        return rows.withColumns(
            {
                name: F.lag(value, offset).over(window)
                for offset, name in enumerate(names, 1)
            }
        )

    def running_sums(self, rows, order_by, sums):
        for context, measures in group_measures_by_context(sums).items():
            window = self._in_order(order_by, context).rowsBetween(
                Window.unboundedPreceding, 0
            )
            rows = rows.withColumns(
                {
                    name: F.zeroifnull(F.sum(value).over(window))
                    for name, value in measures.items()
                }
            )
        return rows

    def sums_to_date(self, rows, time, sums):
        for context, measures in group_measures_by_context(sums).items():
            window = self._in_order([F.asc_nulls_last(time)], context).rangeBetween(
                Window.unboundedPreceding, 0
            )
            rows = rows.withColumns(
                {
                    name: F.zeroifnull(F.sum(value).over(window))
                    for name, value in measures.items()
                }
            )
        return rows

    def max_before(self, rows, time, values):
        preceding_window = self._in_order([time]).rangeBetween(
            Window.unboundedPreceding, -1
        )
        has_time = F.isnotnull(time)
        return rows.withColumns(
            {
                name: F.max(F.when(has_time, value)).over(preceding_window)
                for name, value in values.items()
            }
        )

    def _in_order(self, order_by: Sequence[ColumnOrName], context: Sequence[str] = ()):
        return Window.partitionBy(*self.keys, *context).orderBy(*order_by)

    def _percentile(self, value: Column) -> Column:
        window = self._in_order([value.asc_nulls_last()])
        min_rank = F.rank().over(window)
        max_rank = F.count(value).over(
            window.rangeBetween(Window.unboundedPreceding, 0)
        )
        non_null_count = F.count(value).over(window.rowsBetween(*_ALL_ROWS))
        return F.when(value.isNotNull(), (min_rank + max_rank) / 2 / non_null_count)


class SplitGroups(Groups):
    """Skew-safe implementation using aggregations, joins and range partitions, so no task processes a whole group.

    Each method reads its input more than once, so shuffled results are materialized.
    """

    def totals(self, rows, aggregates):
        tables = []
        for context, measures in group_measures_by_context(aggregates).items():
            group_keys = [*self.keys, *context]
            agg_exprs = (aggregate.alias(name) for name, aggregate in measures.items())
            tables.append((rows.groupBy(*group_keys).agg(*agg_exprs), group_keys))
        return _join_lookup_tables(rows, tables)

    def percentiles(self, rows, values):
        cumulative_df = checkpoint(self._ladder(rows, list(values.values())))
        percentile = (
            (2 * F.col("_at_most") - F.col("_tied") + 1) / 2 / F.col("_present")
        )
        value_cols = {
            f"_value_of_{name}": column(value).cast("double")
            for name, value in values.items()
        }
        tables = []
        for index, (name, value) in enumerate(zip(values, value_cols)):
            counts_df = cumulative_df.where(F.col("_index") == index).withColumnRenamed(
                "_value", value
            )
            tables.append(
                (
                    counts_df.select(*self.keys, value, percentile.alias(name)),
                    [*self.keys, value],
                )
            )
        return _join_lookup_tables(rows.withColumns(value_cols), tables).drop(
            *value_cols
        )

    def median(self, rows, value, name):
        midpoint = F.col("_present") / 2
        spans_midpoint = (F.col("_at_most") >= midpoint) & (
            F.col("_at_most") - F.col("_tied") <= midpoint
        )
        medians_df = (
            self._ladder(rows, [value])
            .where(spans_midpoint)
            .groupBy(*self.keys)
            .agg(F.avg("_value").alias(name))
        )
        return _join_lookup_tables(rows, [(medians_df, self.keys)])

    def numbered(self, rows, order_by, name):
        return ordering.number_rows(rows, self.keys, order_by, name)

    def previous(self, rows, order_by, value, names):
        return materialize(
            ordering.add_lag_columns(rows, self.keys, order_by, value, names),
            "hot-groups",
        )

    def running_sums(self, rows, order_by, sums):
        return materialize(
            ordering.running_sums(rows, self.keys, order_by, sums), "hot-groups"
        )

    def sums_to_date(self, rows, time, sums):
        tables = []
        for context, measures in group_measures_by_context(sums).items():
            group_keys = [*self.keys, *context]
            sums_by_time_df = rows.groupBy(*group_keys, time).agg(
                *(
                    F.sum(value).alias(f"_step_{name}")
                    for name, value in measures.items()
                )
            )
            cumulative_df = ordering.running_sums(
                sums_by_time_df,
                group_keys,
                [F.asc_nulls_last(time)],
                {name: F.col(f"_step_{name}") for name in measures},
            )
            tables.append(
                (
                    cumulative_df.select(*group_keys, time, *measures),
                    [*group_keys, time],
                )
            )
        return _join_lookup_tables(rows, tables)

    def max_before(self, rows, time, values):
        max_exprs = (F.max(value).alias(name) for name, value in values.items())
        max_by_time_df = (
            rows.where(F.isnotnull(time)).groupBy(*self.keys, time).agg(*max_exprs)
        )
        return _join_lookup_tables(
            rows,
            [
                (
                    ordering.max_over_preceding_rows(
                        max_by_time_df, self.keys, time, list(values)
                    ),
                    [*self.keys, time],
                )
            ],
        )

    def _ladder(self, rows: DataFrame, values: Sequence[ColumnOrName]) -> DataFrame:
        """Return each group's distinct values with their frequency, cumulative count and total non-null count."""
        group_keys = [*self.keys, "_index"]
        exploded_df = explode_with_position(
            rows,
            typed_array(values, "double"),
            *self.keys,
            place="_index",
            value="_value",
        )
        non_null_df = exploded_df.where(F.isnotnull("_value"))
        counts_df = non_null_df.groupBy(*group_keys, "_value").agg(
            F.count("*").alias("_tied")
        )
        group_sizes_df = non_null_df.groupBy(*group_keys).agg(
            F.count("*").alias("_present")
        )
        cumulative_df = ordering.running_sums(
            counts_df, group_keys, ["_value"], {"_at_most": F.col("_tied")}
        )
        return lookup(cumulative_df, broadcast_if_small(group_sizes_df), group_keys)


Step = Callable[[DataFrame, Groups], DataFrame]


@dataclass(frozen=True)
class Grouping:
    """Grouping keys, plus the key hashes of groups that are too large for a single task."""

    keys: tuple[str, ...]
    hot: tuple[int, ...] = ()
    all_hot: bool = False

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> Grouping:
        """Detect groups whose estimated row count exceeds ``spark.formbook.hotGroupRows``.

        Only the key columns are scanned, and only a small sample is shuffled. The estimate affects
        the execution plan, never the output. Run this on the source table and reuse the result
        for tables derived from it.
        """
        threshold = int(
            rows.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS))
        )
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
        counts_df = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(F.xxhash64(*keys).alias("fingerprint"))
            .count()
        )
        hot_hashes = [
            row.fingerprint
            for row in counts_df.where(F.col("count") > threshold * fraction).take(
                _MAX_HOT_GROUPS + 1
            )
        ]
        return (
            cls(keys, all_hot=True)
            if len(hot_hashes) > _MAX_HOT_GROUPS
            else cls(keys, tuple(hot_hashes))
        )

    def apply(self, rows: DataFrame, *steps: Step, costly: bool = False) -> DataFrame:
        """Run the steps, in order, over every group of ``rows``.

        If there are hot groups, ``rows`` is read twice. Set ``costly`` to materialize it first.
        """
        if self.all_hot:
            return _run_steps(
                steps, materialize(rows, "hot-groups"), SplitGroups(self.keys)
            )
        if not self.hot:
            return _run_steps(
                steps, rows.repartition(*self.keys), WholeGroups(self.keys)
            )
        if costly:
            rows = materialize(rows, "groups")
        is_hot = F.xxhash64(*self.keys).isin(*self.hot)
        regular_df = _run_steps(
            steps, rows.where(~is_hot).repartition(*self.keys), WholeGroups(self.keys)
        )
        hot_df = _run_steps(
            steps, materialize(rows.where(is_hot), "hot-groups"), SplitGroups(self.keys)
        )
        return regular_df.unionByName(hot_df)


def apply_per_group(rows: DataFrame, keys: Sequence[str], *steps: Step) -> DataFrame:
    """Detect hot groups in ``rows``, then run the steps over every group."""
    return Grouping.of(rows, *keys).apply(rows, *steps)


def _run_steps(steps: Sequence[Step], rows: DataFrame, groups: Groups) -> DataFrame:
    for step in steps:
        rows = step(rows, groups)
    return rows


def _join_lookup_tables(
    rows: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left join each table on its keys, and materialize the result if any was too large to broadcast."""
    sized_tables = map_concurrently(
        rows.sparkSession, sized, [table for table, _ in tables]
    )
    for table, (_, join_keys) in zip(sized_tables, tables):
        rows = lookup(rows, table.rows, join_keys)
    return (
        rows
        if all(table.is_small for table in sized_tables)
        else materialize(rows, "hot-groups")
    )
