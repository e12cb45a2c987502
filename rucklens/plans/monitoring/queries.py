"""Metric series, dashboard panels and alerts, evaluated as of the latest sample timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rucklens.functions.clock import HOUR
from rucklens.functions.server_metrics import DATABASE_JOB, MEMORY, RELAY_QUEUE, UP
from rucklens.operators import alerts, health, scrapes, timeseries
from rucklens.operators.timeseries import Grid, get_max_timestamp
from rucklens.plans import workflows
from rucklens.sources.inputs import Inputs
from rucklens.sources.monitoring import MonitoringStore
from rucklens.toolkit.scratch import new_scratch_path


def scrape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw scrapes and return the stored samples, including an ``up`` sample per scrape."""
    store = MonitoringStore(spark, new_scratch_path(spark, "monitoring"))
    store.load_scrapes(Inputs(spark, data_dir).scrapes)
    return store.samples.read()


def failed_scrape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why a scrape marked its target as down: no response, or its first malformed line."""
    return scrapes.find_failed_scrapes(Inputs(spark, data_dir).scrapes)


def monitoring_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build panels and alerts from raw scrapes, adding a relay queue panel and backlog rule."""
    return workflows.run_monitoring(
        MonitoringStore(spark, new_scratch_path(spark, "monitoring")),
        Inputs(spark, data_dir).scrapes,
        rules=[*alerts.STANDARD_RULES, alerts.RELAY_BACKLOG],
        more_panels={"relay_queue": [RELAY_QUEUE]},
    )


def series_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database servers' raw availability and memory samples for the last hour."""
    samples = Inputs(spark, data_dir).samples
    latest_ts = get_max_timestamp(samples)
    return timeseries.select_series(
        samples, [UP, MEMORY], {"job": DATABASE_JOB}, latest_ts - HOUR, latest_ts
    )


def latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sample for each series."""
    return timeseries.latest_values(Inputs(spark, data_dir).samples)


def availability_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UP or DOWN status of each monitored target."""
    return timeseries.availability_status(Inputs(spark, data_dir).samples)


def gauge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the memory and load gauges at 15-second intervals."""
    samples = Inputs(spark, data_dir).samples
    return health.compute_gauge_levels(samples, Grid.covering(samples))


def counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queries and disk bytes per second over a trailing minute, handling counter resets."""
    samples = Inputs(spark, data_dir).samples
    rates = health.compute_traffic_rates(samples, Grid.covering(samples))
    return rates.withColumnRenamed("value", "rate")


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failed queries and inserts over a trailing five minutes, handling counter resets."""
    samples = Inputs(spark, data_dir).samples
    increases = health.compute_error_increases(samples, Grid.covering(samples))
    return increases.withColumnRenamed("value", "increase")


def monitoring_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all server-health dashboard panels for the last hour."""
    samples = Inputs(spark, data_dir).samples
    latest_ts = get_max_timestamp(samples)
    return health.monitoring_dashboard(samples, latest_ts - HOUR, latest_ts)


def alert_target_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history for unreachable database servers (fires after one minute)."""
    return _build_alert_history(Inputs(spark, data_dir).samples, [alerts.TARGET_DOWN])


def alert_high_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history for memory usage above 1.5 GB (fires after five minutes)."""
    return _build_alert_history(Inputs(spark, data_dir).samples, [alerts.HIGH_MEMORY])


def alert_failed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history for failed queries in a five-minute window (fires immediately)."""
    return _build_alert_history(
        Inputs(spark, data_dir).samples, [alerts.FAILED_QUERIES]
    )


def alert_rules_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all three rules, store their history and return each alert's current state."""
    store = MonitoringStore(spark, new_scratch_path(spark, "monitoring"))
    return store.evaluate_alerts(Inputs(spark, data_dir).samples, alerts.STANDARD_RULES)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the alert history into incidents with start, firing and end times and peak value."""
    samples = Inputs(spark, data_dir).samples
    grid = alerts.evaluation_grid(samples)
    return alerts.alert_episodes(
        alerts.alert_history(samples, alerts.STANDARD_RULES, grid), grid
    )


def target_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime, outages and scrape gaps per target."""
    return health.target_uptime(Inputs(spark, data_dir).samples)


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each server's counter resets, which indicate restarts between successful scrapes."""
    return health.counter_resets(Inputs(spark, data_dir).samples)


def approx_gauge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly median and tail quantiles of memory and load across all servers."""
    return health.estimate_gauge_quantiles(Inputs(spark, data_dir).samples)


def memory_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each server's last-hour memory trend and flag limit breaches in the next hour."""
    samples = Inputs(spark, data_dir).samples
    return health.forecast_memory_usage(samples, get_max_timestamp(samples))


def _build_alert_history(
    samples: DataFrame, rules: Sequence[alerts.AlertRule]
) -> DataFrame:
    return alerts.alert_history(samples, rules, alerts.evaluation_grid(samples))
