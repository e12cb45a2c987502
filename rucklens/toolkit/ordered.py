"""Window functions over skewed groups that may be too large for one task.

A partitioned window sends all rows of a key to one task, and a single key can hold a third of a
table. This module first splits a group into *blocks* of consecutive rows. Windows run per block,
and the little context needed from earlier blocks (trailing rows or totals) is supplied separately.
The results match those of a plain window, which is used when no group needs splitting.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from rucklens.toolkit.scratch import materialize

#: A row's block ID: non-decreasing in sort order, and null if the group was not split.
BLOCK_COLUMN = "_block"

#: Session config key for the row count above which a group is considered hot.
HOT_GROUP_SETTING = "spark.rucklens.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def range_partition_evenly(
    df: DataFrame, order_by: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` into ``num_partitions`` partitions of similar size.

    Ties are broken by source partition ID, so even many identical rows are distributed. The
    partition count is explicit because Spark coalesces partitions by compressed size and would
    otherwise recombine those rows.
    """
    salted_df = df.withColumn("_origin", F.spark_partition_id())
    return salted_df.repartitionByRange(num_partitions, *order_by, "_origin").drop(
        "_origin"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations on rows grouped by ``keys`` and sorted ascending by ``order``.

    Split the rows into blocks with :meth:`cut` or :meth:`cut_hot_groups`, then apply the other
    methods. Keys must not be null.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut(
        self, df: DataFrame, block_id: Column, at_most: int | None = None
    ) -> DataFrame:
        """Split every group where ``block_id`` changes. Use when the ordering bounds block size.

        Splitting is skipped if ``at_most``, a known bound on group size, does not exceed the hot
        group threshold.
        """
        if at_most is not None and at_most <= _get_hot_group_threshold(df):
            return df
        return self._keyed(df).withColumn(
            BLOCK_COLUMN, F.zeroifnull(block_id.cast("long"))
        )

    def cut_hot_groups(self, df: DataFrame) -> DataFrame:
        """Split the largest groups into evenly sized blocks, regardless of value distribution.

        Block boundaries come from sampling, so the split rows are materialized. Every later read
        then sees the same blocks, even after executor loss.
        """
        hot_groups = self._hot_groups(df)
        if not hot_groups:
            return df
        is_hot = reduce(
            and_,
            (F.col(key).isin({row[key] for row in hot_groups}) for key in self.keys),
        )
        # Use several blocks per shuffle partition to offset uneven hashing of blocks to tasks.
        target_blocks = (
            2 * sum(row["count"] for row in hot_groups) // _get_hot_group_threshold(df)
        )
        num_partitions = min(target_blocks, 4 * _get_shuffle_partitions(df))
        partitioned_df = range_partition_evenly(
            df.filter(is_hot), [*self.keys, *self.order], num_partitions
        )
        blocks_df = materialize(
            partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id()),
            "hot-groups",
        )
        return self._keyed(
            df.filter(~is_hot).unionByName(blocks_df, allowMissingColumns=True)
        )

    def look_back(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        max_lag: int = 1,
    ) -> DataFrame:
        """Add window columns from ``build_columns`` that read at most ``max_lag`` preceding rows.

        Each block is padded with copies of its preceding rows, which are dropped afterwards.
        """
        if BLOCK_COLUMN not in df.columns:
            return df.withColumns(dict(build_columns(self._window(df))))
        overlap_df = self._rows_before_blocks(df, max_lag).withColumn(
            "_own", F.lit(False)
        )
        padded_df = df.withColumn("_own", F.lit(True)).unionByName(overlap_df)
        window = self._window(df).orderBy(*self.order, "_own")
        return (
            padded_df.withColumns(dict(build_columns(window)))
            .filter("_own")
            .drop("_own")
        )

    def with_previous(self, df: DataFrame, *cols: str) -> DataFrame:
        """Add a lagged ``previous_<name>`` for each of ``cols``; null in a group's first row."""
        return self.look_back(
            df,
            lambda window: {
                f"previous_{name}": F.lag(name).over(window) for name in cols
            },
        )

    def running_sums(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running sum as ``<name>`` and its group total as ``<name>_total``."""
        window, local_cols = self._window(df), {}
        for name, value in values.items():
            local_cols[name] = F.sum(value).over(window.rowsBetween(_FIRST, 0))
            local_cols[f"{name}_total"] = F.sum(value).over(
                window.rowsBetween(_FIRST, _LAST)
            )
        if BLOCK_COLUMN not in df.columns:
            return df.withColumns(local_cols)

        context_cols, adjusted_cols = {}, {}
        for name, value in values.items():
            offset_col = f"_{name}_before"
            total_col = f"_{name}_overall"
            context_cols[offset_col] = F.sum(F.sum(value)).over(
                self._blocks(_FIRST, -1)
            )
            context_cols[total_col] = F.sum(F.sum(value)).over(
                self._blocks(_FIRST, _LAST)
            )
            adjusted_cols[name] = F.col(name) + F.zeroifnull(offset_col)
            adjusted_cols[f"{name}_total"] = F.coalesce(total_col, f"{name}_total")
        return (
            self._with_context(df, local_cols, context_cols)
            .withColumns(adjusted_cols)
            .drop(*context_cols)
        )

    def running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the maximum non-null ``value`` up to and including the current row as ``name``."""
        local_cols = {name: F.max(value).over(self._window(df).rowsBetween(_FIRST, 0))}
        if BLOCK_COLUMN not in df.columns:
            return df.withColumns(local_cols)
        context_cols = {"_before": F.max(F.max(value)).over(self._blocks(_FIRST, -1))}
        joined_df = self._with_context(df, local_cols, context_cols)
        return joined_df.withColumn(name, F.greatest(name, "_before")).drop(
            *context_cols
        )

    def _with_context(
        self,
        df: DataFrame,
        local_cols: dict[str, Column],
        context_cols: dict[str, Column],
    ) -> DataFrame:
        """Add windows within blocks (``local_cols``) and over block aggregates (``context_cols``)."""
        block_key = [*self.keys, BLOCK_COLUMN]
        agg_exprs = [column.alias(name) for name, column in context_cols.items()]
        block_agg_df = (
            df.filter(F.col(BLOCK_COLUMN).isNotNull())
            .groupBy(*block_key)
            .agg(*agg_exprs)
        )
        return df.withColumns(local_cols).join(block_agg_df, block_key, "left")

    def _hot_groups(self, df: DataFrame) -> list[Row]:
        """Collect the keys and ``count`` of the largest groups above the hot group threshold.

        At most one group per shuffle partition is collected, since any remaining group is no
        larger than an average partition.
        """
        counts_df = (
            df.groupBy(*self.keys)
            .count()
            .filter(F.col("count") > _get_hot_group_threshold(df))
        )
        return (
            counts_df.orderBy(F.desc("count"))
            .limit(_get_shuffle_partitions(df))
            .collect()
        )

    def _rows_before_blocks(self, df: DataFrame, max_lag: int) -> DataFrame:
        """Return copies of the ``max_lag`` rows before each block, labelled with that block's ID.

        Each is among the last ``max_lag`` rows of its own block, which may have fewer rows still.
        """
        desc_window = self._window(df).orderBy(*map(F.desc, self.order))
        tails_df = (
            df.filter(F.col(BLOCK_COLUMN).isNotNull())
            .withColumn("_from_the_end", F.row_number().over(desc_window))
            .filter(F.col("_from_the_end") <= max_lag)
        )
        tail_window = Window.partitionBy(*self.keys).orderBy(
            BLOCK_COLUMN, F.desc("_from_the_end")
        )
        next_blocks = F.collect_set(BLOCK_COLUMN).over(
            tail_window.rowsBetween(1, max_lag)
        )
        return (
            tails_df.withColumn(
                "_borrowers", F.array_except(next_blocks, F.array(BLOCK_COLUMN))
            )
            .withColumn(BLOCK_COLUMN, F.explode("_borrowers"))
            .select(*df.columns)
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Apply up front the null key filter implied by the join in :meth:`_with_context`.

        Otherwise Spark would infer it for one branch only, preventing shuffle reuse between them.
        """
        return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in self.keys))

    def _window(self, df: DataFrame) -> WindowSpec:
        partition_cols = (
            [*self.keys, BLOCK_COLUMN] if BLOCK_COLUMN in df.columns else self.keys
        )
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _blocks(self, start: int, end: int) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN).rowsBetween(start, end)
        )


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
