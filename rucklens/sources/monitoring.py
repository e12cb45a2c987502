"""Storage for server monitoring data: parsed samples and alert history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from rucklens import schemas
from rucklens.operators import alerts
from rucklens.operators.alerts import STANDARD_RULES, AlertRule
from rucklens.operators.scrapes import parse_scrapes
from rucklens.sources.tables import BY_DAY, Table
from rucklens.toolkit.scratch import materialize


class MonitoringStore:
    """The monitoring tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root
        self.samples = Table(
            spark, f"{root}/samples", schemas.SCRAPED_SAMPLE, folders=[BY_DAY]
        )
        self.history = Table(
            spark, f"{root}/alert_history", schemas.ALERT, folders=[BY_DAY]
        )
        series_schema = schemas.schema(schemas.ALERT, labels=StringType())
        self.series_history = Table(
            spark, f"{root}/series_alerts", series_schema, folders=[BY_DAY]
        )

    def load_scrapes(self, scrapes: DataFrame, label: str | None = None) -> None:
        """Parse metric scrapes and append their samples."""
        self.samples.append(parse_scrapes(scrapes), label)

    def evaluate_alerts(
        self, samples: DataFrame, rules: Sequence[AlertRule] = STANDARD_RULES
    ) -> DataFrame:
        """Evaluate ``rules``, overwrite the alert history and return each alert's latest state."""
        series_bounds = materialize(alerts.series_time_bounds(samples, rules), "series")
        grid = alerts.evaluation_grid(series_bounds)
        self.history.replace(alerts.alert_history(samples, rules, grid))
        return alerts.alert_status(self.history.read(), series_bounds, rules, grid)
