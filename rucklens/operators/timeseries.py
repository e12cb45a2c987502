"""Resample gauges and counters onto a regular time grid.

A sample is a ``ts`` and a ``value``; every other column is a label, and labels identify a series.
Non-finite values are ignored, and duplicate timestamps in a series keep the largest value.

Samples are exploded to the steps they cover instead of being range-joined to a grid. A series is
never sorted as a whole: it is partitioned into time buckets, each with a copy of the few samples
just before it, so a long or high-volume series is distributed across many tasks.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rucklens.functions.clock import (
    EPOCH,
    HOUR,
    ceil_to,
    floor_datetime,
    floor_to,
    instant,
    to_micros,
    period_start,
)
from rucklens.functions.server_metrics import UP
from rucklens.toolkit.ordered import BLOCK_COLUMN, OrderedGroups
from rucklens.toolkit.parallel import compute_task_count

SCRAPE_INTERVAL = timedelta(seconds=15)

#: How long a gauge's last value is forward-filled after its series stops reporting.
LOOKBACK = timedelta(minutes=5)

# A time bucket is N times the lookback, so about one sample in N is copied to the next bucket.
_BUCKET_LOOKBACK_MULTIPLIER = 12


@dataclass(frozen=True)
class Grid:
    """Epoch-aligned timestamps every ``step`` from ``start``, if given, to ``end`` inclusive."""

    end: datetime
    step: timedelta = SCRAPE_INTERVAL
    start: datetime | None = None

    @classmethod
    def covering(cls, samples: DataFrame, step: timedelta = SCRAPE_INTERVAL) -> "Grid":
        """Build a grid spanning the time range of ``samples``, regardless of their values."""
        bounds = samples.agg(
            *(F.unix_micros(agg_fn("ts")) for agg_fn in (F.min, F.max))
        ).collect()[0]
        start, end = (instant(bound or 0) for bound in bounds)
        return cls(end, step, start)

    @property
    def last_step(self) -> datetime:
        """The latest timestamp on the grid."""
        return floor_datetime(self.end, self.step)

    @property
    def max_steps(self) -> int | None:
        """An upper bound on the number of steps, or ``None`` without a ``start``."""
        return None if self.start is None else (self.end - self.start) // self.step + 1


def get_label_columns(samples: DataFrame) -> list[str]:
    """Return the columns that identify a series."""
    return [name for name in samples.columns if name not in ("ts", "value")]


def get_max_timestamp(df: DataFrame, column: str = "ts") -> datetime:
    """Return the latest timestamp in ``column``, used as "now", or the epoch if there is none."""
    latest = df.agg(F.unix_micros(F.max(column))).collect()[0][0]
    return EPOCH if latest is None else instant(latest)


def select_series(
    samples: DataFrame,
    metrics: Collection[str] | None = None,
    labels: Mapping[str, str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter raw samples by ``metrics`` and ``labels``, from ``start`` to ``end`` inclusive."""
    if metrics is not None:
        samples = samples.filter(F.col("metric").isin(*metrics))
    for name, value in (labels or {}).items():
        samples = samples.filter(F.col(name) == value)
    if start is not None:
        samples = samples.filter(F.col("ts") >= start)
    if end is not None:
        samples = samples.filter(F.col("ts") <= end)
    return samples


def is_finite() -> Column:
    """Return whether a sample's value is not null, NaN or infinite."""
    return F.expr("abs(value) < double('inf')")


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Return the samples that have a finite value."""
    return samples.filter(is_finite())


def clean_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, keeping the largest finite value per series and timestamp.

    Partial aggregation reduces duplicates before the shuffle.
    """
    grouped = filter_finite_samples(samples).groupBy(*get_label_columns(samples), "ts")
    return grouped.agg(F.max("value").alias("value"))


def latest_values(samples: DataFrame) -> DataFrame:
    """Return the latest finite sample of each series, regardless of age."""
    labels = get_label_columns(samples)
    latest = F.max(F.struct("ts", "value")).alias("last")
    return (
        filter_finite_samples(samples)
        .groupBy(*labels)
        .agg(latest)
        .select(*labels, "last.*")
    )


def availability_status(samples: DataFrame) -> DataFrame:
    """Return each target's latest scrape status, ``UP`` or ``DOWN``. Also works on a stream."""
    status = F.when(F.col("value") == 1, "UP").when(F.col("value") == 0, "DOWN")
    return latest_values(select_series(samples, [UP]).drop("metric")).withColumn(
        "status", status
    )


def gauge_series(
    samples: DataFrame, grid: Grid, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Forward-fill each series onto the grid, omitting steps with no sample within ``lookback``."""
    labels = get_label_columns(samples)
    bucket_window = Window.partitionBy(*labels, "_stretch").orderBy("_at")
    next_sample_at = F.lead("_at").over(bucket_window)
    spans = _assign_time_buckets(samples, grid, lookback).withColumn(
        "_until", F.least("_until", next_sample_at - 1)
    )
    return _explode_grid_steps(spans, grid).select(
        *labels, F.timestamp_micros("_step").alias("ts"), "value"
    )


def counter_increase(samples: DataFrame, grid: Grid, lookback: timedelta) -> DataFrame:
    """Compute each counter's increase over the ``lookback`` before every step, bounds inclusive.

    A decrease is treated as a counter reset to 0. The increase between the range's first and last
    samples is extrapolated towards its bounds. Ranges with fewer than two samples produce no row.

    A task holds aggregation state for every step its samples cover, so the samples are counted
    first and repartitioned according to the estimated number of steps.
    """
    labels = get_label_columns(samples)
    estimated_steps = _filter_to_grid_range(samples, grid, lookback).count() * max(
        1, lookback // grid.step
    )
    num_partitions = compute_task_count(samples.sparkSession, estimated_steps)
    bucketed = _assign_time_buckets(samples, grid, lookback).repartition(
        num_partitions, *labels, "_stretch"
    )
    bucket_window = Window.partitionBy(*labels, "_stretch").orderBy("_at")
    pairs = bucketed.withColumns(
        {
            "_since": F.lag("_at").over(bucket_window),
            "_growth": counter_growth(
                F.lag("value").over(bucket_window), F.col("value")
            ),
        }
    )
    pair_in_range = F.col("_since") >= F.col("_step") - to_micros(lookback)
    ranges = (
        _explode_grid_steps(pairs, grid)
        .groupBy(*labels, "_stretch", "_step")
        .agg(
            F.count("*").alias("samples"),
            F.min("_at").alias("first_at"),
            F.max("_at").alias("last_at"),
            F.min_by("value", "_at").alias("first_value"),
            F.sum(F.when(pair_in_range, F.col("_growth"))).alias("observed"),
        )
    )
    return ranges.filter("samples >= 2").select(
        *labels,
        F.timestamp_micros("_step").alias("ts"),
        _extrapolate_increase(lookback).alias("value")
    )


def counter_rate(samples: DataFrame, grid: Grid, lookback: timedelta) -> DataFrame:
    """Return :func:`counter_increase` as a per-second rate."""
    increases = counter_increase(samples, grid, lookback)
    return increases.withColumn("value", F.col("value") / lookback.total_seconds())


def with_previous_values(samples: DataFrame) -> DataFrame:
    """Clean samples and add the ``previous_value`` in their series, with no lookback limit."""
    series = OrderedGroups(get_label_columns(samples), ["ts"])
    by_hour = series.cut(clean_samples(samples), period_start("ts", HOUR))
    return series.with_previous(by_hour, "value").drop(BLOCK_COLUMN)


def counter_growth(previous: Column, value: Column) -> Column:
    """Return the reset-aware delta between counter samples, or null without a previous sample."""
    return F.when(value < previous, value).otherwise(value - previous)


def _extrapolate_increase(lookback: timedelta) -> Column:
    """Linearly extrapolate the ``observed`` increase over the range's unsampled ends.

    A boundary gap of 1.1 mean sample intervals or more means the series started or stopped there,
    and counts as half an interval. Backward extrapolation stops where the counter would be 0.
    """
    observed = F.col("observed")
    first_value = F.col("first_value")
    span = F.col("last_at") - F.col("first_at")
    num_intervals = F.col("samples") - 1

    def limit_gap(gap: Column) -> Column:
        return F.when(10 * gap * num_intervals < 11 * span, gap).otherwise(
            span / num_intervals / 2
        )

    duration_to_zero = F.when(
        (observed > 0) & (first_value >= 0), span * (first_value / observed)
    )
    start_gap = F.least(
        limit_gap(F.col("first_at") - F.col("_step") + to_micros(lookback)),
        duration_to_zero,
    )
    end_gap = limit_gap(F.col("_step") - F.col("last_at"))
    return observed * ((start_gap + span + end_gap) / span)


def _filter_to_grid_range(
    samples: DataFrame, grid: Grid, lookback: timedelta
) -> DataFrame:
    """Return the raw samples from ``lookback`` before the grid's start to its end."""
    earliest = None if grid.start is None else grid.start - lookback
    return select_series(samples, start=earliest, end=grid.end)


def _assign_time_buckets(
    samples: DataFrame, grid: Grid, lookback: timedelta
) -> DataFrame:
    """Clean samples and replicate each to every time bucket overlapping the ``lookback`` after it.

    Added columns are in microseconds: ``_at`` is the sample's timestamp, ``_stretch`` the bucket's
    start, and ``_from`` to ``_until`` the part of the grid the sample covers within that bucket.
    """
    bucket_size = to_micros(max(lookback, grid.step)) * _BUCKET_LOOKBACK_MULTIPLIER
    cleaned = clean_samples(_filter_to_grid_range(samples, grid, lookback))

    sample_at = F.col("_at")
    bucket_start = F.col("_stretch")
    valid_until = sample_at + to_micros(lookback)
    buckets = F.sequence(
        floor_to(sample_at, bucket_size),
        floor_to(valid_until, bucket_size),
        F.lit(bucket_size),
    )
    lower_bounds = (
        [sample_at, bucket_start]
        if grid.start is None
        else [sample_at, bucket_start, F.lit(to_micros(grid.start))]
    )
    return (
        cleaned.select(
            *get_label_columns(samples), F.unix_micros("ts").alias("_at"), "value"
        )
        .withColumn("_stretch", F.explode(buckets))
        .withColumns(
            {
                "_from": ceil_to(F.greatest(*lower_bounds), to_micros(grid.step)),
                "_until": F.least(
                    valid_until,
                    bucket_start + (bucket_size - 1),
                    F.lit(to_micros(grid.end)),
                ),
            }
        )
    )


def _explode_grid_steps(spans: DataFrame, grid: Grid) -> DataFrame:
    steps = F.sequence("_from", "_until", F.lit(to_micros(grid.step)))
    return spans.filter("_from <= _until").withColumn("_step", F.explode(steps))
