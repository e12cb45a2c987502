"""Multi-step workflows that run against a warehouse or a monitoring store."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.functions.clock import HOUR
from rucklens.operators import alerts, charts, health, reports
from rucklens.operators.scrapes import normalize_sample_labels
from rucklens.operators.timeseries import Grid
from rucklens.sources.monitoring import MonitoringStore
from rucklens.sources.tables import Table
from rucklens.sources.warehouse import Warehouse
from rucklens.streaming.ingest import EventIngest
from rucklens.toolkit.combine import union_all, union_labelled
from rucklens.toolkit.parallel import run_concurrently
from rucklens.toolkit.scratch import materialize


def export(results: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each result to a table of the same name in ``folder``, overwriting any prior export."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = Table(df.sparkSession, f"{folder}/{name}", df.schema)
        table.replace(df)
        return table.read()

    spark = next(iter(results.values())).sparkSession
    exported_dfs = run_concurrently(
        spark, *(partial(write_table, *item) for item in results.items())
    )
    return dict(zip(results, exported_dfs))


def verify_load(warehouse: Warehouse) -> DataFrame:
    """Build the post-load verification report without modifying the warehouse."""
    return reports.build_load_report(
        warehouse.events.read(),
        warehouse.player_match_metrics(),
        warehouse.career_zone_activity(),
    )


def refresh_charts(
    metrics: DataFrame, activity: DataFrame, folder: str, teams: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Export the data for all four charts, optionally filtered to ``teams``."""
    return export(charts.build_dashboard_charts(metrics, activity, teams), folder)


def refresh_dashboard(
    warehouse: Warehouse, folder: str, teams: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Run :func:`refresh_charts` on a warehouse, materializing the mart that three charts share."""
    metrics = materialize(warehouse.player_match_metrics(), "player-metrics")
    return refresh_charts(metrics, warehouse.career_zone_activity(), folder, teams)


@dataclass(frozen=True)
class InitialLoadResult:
    """Check results and chart data from an initial load, stored under the warehouse root."""

    checks: DataFrame
    charts: dict[str, DataFrame]


def run_initial_load(
    warehouse: Warehouse, players: DataFrame, matches: DataFrame, messages: DataFrame
) -> InitialLoadResult:
    """Set up the warehouse, ingest the ``messages`` stream and export checks and chart data."""
    warehouse.setup(players, matches)
    EventIngest(warehouse).drain(messages)
    exported_reports, exported_charts = run_concurrently(
        warehouse.spark,
        partial(
            export, {"load_checks": verify_load(warehouse)}, f"{warehouse.root}/reports"
        ),
        partial(refresh_dashboard, warehouse, f"{warehouse.root}/dashboard"),
    )
    return InitialLoadResult(exported_reports["load_checks"], exported_charts)


def run_monitoring(
    store: MonitoringStore,
    scrapes: DataFrame,
    rules: Sequence[alerts.AlertRule],
    more_panels: Mapping[str, Collection[str]],
) -> DataFrame:
    """Load ``scrapes`` into a new ``store`` and return the last hour's panels and all alerts.

    Relayed targets appear under their own names, and each label set is a separate series.
    """
    store.load_scrapes(scrapes)
    samples = materialize(
        normalize_sample_labels(store.samples.read(), scrapes), "series"
    )
    grid = alerts.evaluation_grid(samples)
    store.series_history.replace(alerts.alert_history(samples, rules, grid))

    panel_grid = Grid(grid.end, start=grid.end - HOUR)
    standard_panels = health.monitoring_dashboard(
        samples, panel_grid.start, panel_grid.end
    )
    panels = union_all(
        [standard_panels, *health.build_gauge_panels(samples, more_panels, panel_grid)]
    )
    metric = F.coalesce(
        *(F.when(F.col("alert") == rule.name, rule.metric) for rule in rules)
    )
    history = alerts.with_annotations(store.series_history.read(), rules).withColumn(
        "metric", metric
    )
    dfs_by_kind = {"panel": panels, "alert": history}
    renamed_dfs = {
        kind: df.withColumnRenamed(kind, "name") for kind, df in dfs_by_kind.items()
    }
    common_columns = (
        "kind",
        "name",
        "metric",
        "job",
        "instance",
        "labels",
        "ts",
        "value",
    )
    alert_columns = "severity", "state", "active_since", "summary", "description"
    return union_labelled("kind", renamed_dfs).select(*common_columns, *alert_columns)
