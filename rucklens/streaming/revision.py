"""Determine which time series steps a micro-batch must compute and which data they require."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.functions.clock import floor_div, to_micros
from rucklens.operators.health import TARGET_KEY
from rucklens.sources.tables import Table
from rucklens.toolkit.joins import join_skewed_to_aggregate


@dataclass(frozen=True)
class RevisionScope:
    """The time steps that are *due* for computation because of the new samples in ``arrived``.

    For every target these are the steps from ``settled``, the previous high-water mark, to ``now``.
    A late sample also invalidates its own target's steps within ``reach``, the lookback window. No
    due step precedes ``earliest``. Time is divided into buckets of width ``reach`` so that samples
    and steps can be matched with an equi-join.
    """

    arrived: DataFrame
    reach: timedelta
    earliest: datetime
    settled: datetime
    now: datetime

    def samples_in_reach(self, table: Table) -> DataFrame:
        """Read the samples that due steps depend on, scanning only their hourly partitions."""
        cutoff = self.settled - self.reach
        recent_df = table.read(since=cutoff)
        if self.earliest == self.settled:
            return recent_df
        (partitioning,), ts = table.folders, F.col("ts")
        timestamps = F.sequence(
            ts - self.reach, ts + self.reach, F.lit(partitioning.width)
        )
        hours_df = self._late.select(
            F.explode(F.array_append(timestamps, ts + self.reach)).alias("ts")
        )
        older_df = table.read(near=hours_df).filter(ts < cutoff)
        required_df = self._with_late_span(older_df, slots=(-1, 0, 1)).filter(
            ts.between(
                F.col("first_late") - self.reach, F.col("last_late") + self.reach
            )
        )
        return recent_df.unionByName(required_df.select(*recent_df.columns))

    def marked(self, steps: DataFrame) -> DataFrame:
        """Add a boolean ``due`` column that flags the ``steps`` to compute or recompute."""
        ts = F.col("ts")
        if self.earliest == self.settled:
            return steps.withColumn("due", ts >= self.settled)
        is_invalidated = ts.between(
            F.col("first_late"), F.col("last_late") + self.reach
        )
        is_due = (ts >= self.settled) | is_invalidated.eqNullSafe(True)
        return self._with_late_span(steps, slots=(0, 1)).select(
            *steps.columns, is_due.alias("due")
        )

    def since_first_due(self, results: Table, margin: timedelta) -> DataFrame:
        """Read each target's results, starting ``margin`` before its first due step.

        Rows that precede that step are flagged in ``leads_in``.
        """
        results_df = results.read(since=self.earliest - margin)
        ts = F.col("ts")
        if self.earliest == self.settled:
            return results_df.withColumn("leads_in", ts < self.settled)
        first_late_df = self._late.groupBy(*TARGET_KEY).agg(
            F.min("ts").alias("first_late")
        )
        first_due_ts = F.coalesce("first_late", F.lit(self.settled))
        return (
            join_skewed_to_aggregate(results_df, first_late_df, TARGET_KEY, "left")
            .filter(ts >= first_due_ts - margin)
            .select(*results_df.columns, (ts < first_due_ts).alias("leads_in"))
        )

    @property
    def _late(self) -> DataFrame:
        return self.arrived.filter(F.col("ts") < self.settled)

    def _slot(self) -> Column:
        return floor_div(F.unix_micros("ts"), to_micros(self.reach))

    def _with_late_span(self, df: DataFrame, slots: tuple[int, ...]) -> DataFrame:
        """Add the first and last timestamps of the late samples that match each row's target.

        A sample matches if its time bucket plus one of the offsets in ``slots`` equals the row's.
        """
        late_spans_df = (
            self._late.withColumn("ahead", F.explode(F.lit(list(slots))))
            .groupBy(*TARGET_KEY, (self._slot() + F.col("ahead")).alias("slot"))
            .agg(F.min("ts").alias("first_late"), F.max("ts").alias("last_late"))
        )
        return join_skewed_to_aggregate(
            df.withColumn("slot", self._slot()),
            late_spans_df,
            [*TARGET_KEY, "slot"],
            "left",
        )
