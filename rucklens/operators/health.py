"""Server health: the monitoring dashboard, uptime, load levels and memory forecasting."""

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.functions import server_metrics as names
from rucklens.functions.clock import HOUR, MINUTE, period_start, seconds_between
from rucklens.functions.kpis import percent
from rucklens.operators import timeseries
from rucklens.operators.timeseries import Grid, clean_samples, select_series
from rucklens.toolkit.combine import union_all, union_labelled
from rucklens.toolkit.ordered import OrderedGroups

TARGET_KEY = ("job", "instance")

# Lookback windows for the traffic and error metrics.
TRAFFIC_WINDOW = MINUTE
ERROR_WINDOW = 5 * MINUTE

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_gauge_levels(samples: DataFrame, grid: Grid) -> DataFrame:
    """Resample the memory and load gauges at each grid step."""
    return timeseries.gauge_series(
        select_series(samples, [names.MEMORY, *names.LOAD_GAUGES]), grid
    )


def compute_traffic_rates(samples: DataFrame, grid: Grid) -> DataFrame:
    """Compute queries and disk bytes per second over the minute before each grid step."""
    counters = select_series(samples, names.QUERY_COUNTERS + names.DISK_COUNTERS)
    return timeseries.counter_rate(counters, grid, TRAFFIC_WINDOW)


def compute_error_increases(samples: DataFrame, grid: Grid) -> DataFrame:
    """Count failed queries and failed inserts in the five minutes before each grid step."""
    counters = select_series(samples, names.ERROR_COUNTERS)
    return timeseries.counter_increase(counters, grid, ERROR_WINDOW)


def compute_counter_measures(samples: DataFrame, grid: Grid) -> DataFrame:
    """Union traffic rates and error increases, labelled by a ``measure`` column."""
    measures = {
        "rate": compute_traffic_rates(samples, grid),
        "increase": compute_error_increases(samples, grid),
    }
    return union_labelled("measure", measures)


def monitoring_dashboard(
    samples: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build the data points for every dashboard panel from ``start`` to ``end``.

    Reads only that range, plus the few minutes of lookback needed for its first steps.
    """
    grid = Grid(end, start=start)
    is_monitored = F.col("job").isin(names.DATABASE_JOB, names.MONITOR_JOB)
    in_range = select_series(samples, [names.UP, names.MEMORY], start=start, end=end)
    latest = timeseries.latest_values(
        in_range.filter(is_monitored | (F.col("metric") != names.UP))
    )
    panels = [
        _assign_panels(
            latest, {"availability": [names.UP], "memory_now": [names.MEMORY]}
        ),
        _assign_panels(
            compute_gauge_levels(samples, grid),
            {"memory": [names.MEMORY], "load": names.LOAD_GAUGES},
        ),
        _assign_panels(
            compute_traffic_rates(samples, grid),
            {"query_rate": names.QUERY_COUNTERS, "disk_io": names.DISK_COUNTERS},
        ),
        _assign_panels(
            compute_error_increases(samples, grid), {"errors": names.ERROR_COUNTERS}
        ),
    ]
    return union_all(panels).select("panel", *samples.columns)


def build_gauge_panels(
    samples: DataFrame, panels: Mapping[str, Collection[str]], grid: Grid
) -> list[DataFrame]:
    """Return one DataFrame of resampled gauges for each additional panel in ``panels``."""
    return [
        timeseries.gauge_series(select_series(samples, metrics), grid).withColumn(
            "panel", F.lit(name)
        )
        for name, metrics in panels.items()
    ]


def target_uptime(samples: DataFrame) -> DataFrame:
    """Compute each target's uptime percentage, outages and longest gap between scrapes."""
    groups = OrderedGroups(TARGET_KEY, ["ts"])
    is_down = F.col("value") == 0
    scrapes = clean_samples(select_series(samples, [names.UP]).drop("metric"))
    hourly = groups.cut(scrapes, period_start("ts", HOUR))
    # Gaps and islands: failed scrapes in one outage share the same running count of successes.
    cumulative = groups.running_sums(
        groups.with_previous(hourly, "ts"), good=(~is_down).cast("int")
    )
    islands = cumulative.groupBy(*TARGET_KEY, "good").agg(
        F.count("*").alias("scrapes"),
        F.count_if(is_down).alias("failed"),
        F.max(seconds_between("previous_ts", "ts")).alias("silence"),
    )
    return islands.groupBy(*TARGET_KEY).agg(
        F.sum("scrapes").alias("samples"),
        F.sum("failed").alias("down_samples"),
        percent(F.max("good"), F.sum("scrapes")).alias("uptime_pct"),
        F.count_if(F.col("failed") > 0).alias("outages"),
        F.max("failed").alias("longest_outage_samples"),
        F.max("silence").alias("longest_silence_seconds"),
    )


def counter_resets(samples: DataFrame) -> DataFrame:
    """Find scrapes where a server's counters decreased. All resetting at once means a restart."""
    counters = samples.filter(F.col("metric").startswith(names.COUNTER_PREFIX))
    scrapes = timeseries.with_previous_values(counters).groupBy(*TARGET_KEY, "ts")
    return scrapes.agg(
        F.count_if(F.col("value") < F.col("previous_value")).alias("counters_reset"),
        F.count_if(F.col("previous_value") > 0).alias("counters_running"),
    ).filter("counters_reset > 0")


def estimate_gauge_quantiles(
    samples: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate hourly p50, p95 and p99 per gauge across all servers, using mergeable sketches."""
    gauges = clean_samples(
        samples.filter(F.col("metric").startswith(names.GAUGE_PREFIX))
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), int(1 / rank_error)
    )
    hourly = gauges.groupBy("metric", period_start("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("samples"), quantiles.alias("levels")
    )
    quantile_columns = {
        name: F.col("levels")[index] for index, name in enumerate(QUANTILES)
    }
    return hourly.withColumns(quantile_columns).drop("levels")


def forecast_memory_usage(
    samples: DataFrame,
    now: datetime,
    lookback: timedelta = HOUR,
    horizon: timedelta = HOUR,
    limit: float = names.MEMORY_LIMIT_BYTES,
) -> DataFrame:
    """Forecast each server's memory usage ``horizon`` ahead by linear regression on recent data."""
    recent = clean_samples(
        select_series(samples, [names.MEMORY], start=now - lookback, end=now)
    )
    # Measure time relative to the forecast timestamp, so the intercept is the forecast.
    seconds = seconds_between(F.lit(now + horizon), "ts")
    is_constant = F.min("value") == F.max("value")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("value", seconds))
    forecast = F.when(is_constant, F.max("value")).otherwise(
        F.regr_intercept("value", seconds)
    )
    forecasts = recent.groupBy(*TARGET_KEY).agg(
        F.count("*").alias("samples"),
        slope.alias("bytes_per_second"),
        forecast.alias("forecast_bytes"),
    )
    return forecasts.filter("samples >= 2").withColumn(
        "over_limit", F.col("forecast_bytes") > limit
    )


def _assign_panels(
    points: DataFrame, panels: Mapping[str, Collection[str]]
) -> DataFrame:
    cases = [
        F.when(F.col("metric").isin(*metrics), panel)
        for panel, metrics in panels.items()
    ]
    return points.withColumn("panel", F.coalesce(*cases))
