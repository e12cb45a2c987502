"""Streaming jobs that compute availability, counter rates and alerts from metric samples."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from rucklens import schemas
from rucklens.functions.clock import instant
from rucklens.functions.server_metrics import (
    DISK_COUNTERS,
    ERROR_COUNTERS,
    QUERY_COUNTERS,
)
from rucklens.operators import alerts, health, timeseries
from rucklens.operators.alerts import STANDARD_RULES, AlertRule
from rucklens.operators.health import TARGET_KEY
from rucklens.operators.timeseries import Grid
from rucklens.sources.tables import BY_DAY, BY_HOUR, KeyedTable, Table
from rucklens.streaming.job import LiveJob
from rucklens.streaming.revision import RevisionScope
from rucklens.toolkit.combine import create_literal_df, union_all


class LiveAvailability(LiveJob):
    """Tracks each target's status, keeping its latest sample in Spark's state store."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.status = KeyedTable(
            spark, f"{base_path}/status", schemas.TARGET_STATUS, TARGET_KEY
        )
        super().__init__(base_path, [self.status])

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return timeseries.availability_status(stream_df)

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.status.upsert(batch_df, label)

    def result(self) -> DataFrame:
        return self.status.read()


class RevisingJob(LiveJob):
    """Computes time steps as soon as event time passes them, and recomputes them for late data.

    The ``clock`` table holds the high-water mark: the latest sample timestamp seen. Samples are
    partitioned by hour, and a micro-batch reads only those within ``lookback`` of the steps it has
    to compute.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        output: KeyedTable,
        lookback: timedelta,
    ) -> None:
        self.output = output
        self.reach = lookback
        self.samples = Table(
            spark, f"{base_path}/samples", schemas.SAMPLE, folders=[BY_HOUR]
        )
        self.clock = Table(
            spark, f"{base_path}/clock", schemas.schema(settled=TimestampType())
        )
        super().__init__(base_path, [self.clock, self.samples, self.output])

    @abstractmethod
    def relevant(self, samples_df: DataFrame) -> DataFrame:
        """Filter to the samples that the result depends on."""

    @abstractmethod
    def revise(self, samples_df: DataFrame, scope: RevisionScope, label: str) -> None:
        """Compute the steps in ``scope`` from ``samples_df`` and write them."""

    def write(self, batch_df: DataFrame, label: str) -> None:
        new_samples_df = timeseries.filter_finite_samples(self.relevant(batch_df))
        timestamp_dfs = [
            batch_df.select("ts"),
            new_samples_df.selectExpr("ts AS counted"),
            self.clock.read(),
        ]
        bounds = (F.min("counted"), F.max("ts"), F.max("settled"))
        min_ts, max_ts, prev_high_water = (
            union_all(timestamp_dfs).agg(*map(F.unix_micros, bounds)).collect()[0]
        )
        if max_ts is None:
            return
        high_water = max_ts if prev_high_water is None else max(max_ts, prev_high_water)
        min_ts = high_water if min_ts is None else min_ts
        prev_high_water = min_ts if prev_high_water is None else prev_high_water
        scope = RevisionScope(
            new_samples_df,
            self.reach,
            *map(instant, (min(min_ts, prev_high_water), prev_high_water, high_water)),
        )
        # Advance the high-water mark last, so a batch retried after a crash gets the same scope.
        self.samples.append(new_samples_df, label)
        self.revise(scope.samples_in_reach(self.samples), scope, label)
        self.clock.replace(
            create_literal_df(batch_df.sparkSession, self.clock.schema, [[scope.now]])
        )

    def result(self) -> DataFrame:
        return self.output.read()


class LiveCounters(RevisingJob):
    """Computes traffic rates and error increases at every 15-second step."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        key = ["metric", *TARGET_KEY, "ts"]
        output = KeyedTable(
            spark, f"{base_path}/counters", schemas.COUNTER_GROWTH, key, [BY_DAY]
        )
        super().__init__(
            spark, base_path, output, max(health.TRAFFIC_WINDOW, health.ERROR_WINDOW)
        )

    def relevant(self, samples_df: DataFrame) -> DataFrame:
        return timeseries.select_series(
            samples_df, QUERY_COUNTERS + DISK_COUNTERS + ERROR_COUNTERS
        )

    def revise(self, samples_df: DataFrame, scope: RevisionScope, label: str) -> None:
        measures_df = health.compute_counter_measures(
            samples_df, Grid(scope.now, start=scope.earliest)
        )
        self.output.upsert(scope.marked(measures_df).filter("due"), label)


class LiveAlerts(RevisingJob):
    """Maintains the alert history.

    Each alert's last row before the recomputed steps is the state that continues an active run
    across batches. A late sample can add evaluations, shift the start of a run, or retract
    evaluations that no longer hold.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        rules: Sequence[AlertRule] = STANDARD_RULES,
    ) -> None:
        self.rules = rules
        key = ["alert", *TARGET_KEY, "ts"]
        output = KeyedTable(
            spark, f"{base_path}/alert_history", schemas.ALERT, key, [BY_DAY]
        )
        super().__init__(spark, base_path, output, max(rule.reach for rule in rules))

    def relevant(self, samples_df: DataFrame) -> DataFrame:
        return alerts.filter_monitored_samples(samples_df, self.rules)

    def revise(self, samples_df: DataFrame, scope: RevisionScope, label: str) -> None:
        grid = Grid(scope.now, alerts.EVALUATION_INTERVAL, scope.earliest)
        recomputed_df = scope.marked(
            alerts.evaluate_rules(samples_df, self.rules, grid)
        ).filter("due")
        existing_df = scope.marked(scope.since_first_due(self.output, grid.step))
        retained_df = existing_df.filter("NOT due")
        # Evaluations after a recomputed one stay valid, but the start of their run may change.
        carryover_df = retained_df.withColumn(
            "active_since", F.expr("if(leads_in, active_since, NULL)")
        )
        states_df = alerts.assign_alert_states(
            union_all([carryover_df, recomputed_df]), self.rules, grid
        )
        changed_df = states_df.join(
            retained_df, [*self.output.key, "active_since"], "left_anti"
        )
        self.output.upsert(changed_df, label, withdraw=existing_df.filter("due"))
