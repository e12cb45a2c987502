"""Threshold alerts over metric series. Alerts are stored and displayed; no notifications are sent.

Alerts are keyed by target. If the samples have a ``labels`` column, the history tracks runs of
consecutive true evaluations separately for each of its values.
"""

import json
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens import schemas
from rucklens.functions import server_metrics
from rucklens.functions.clock import DAY, MINUTE, to_micros, period_start
from rucklens.operators import timeseries
from rucklens.operators.timeseries import Grid
from rucklens.toolkit.combine import union_all
from rucklens.toolkit.ordered import OrderedGroups

EVALUATION_INTERVAL = timedelta(seconds=30)
ALERT_KEY_COLUMNS = ("alert", "severity", "job", "instance")

_COMPARISONS = {
    "==": operator.eq,
    "!=": operator.ne,
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}


@dataclass(frozen=True)
class AlertRule:
    """A condition on ``metric`` that is pending once true, and fires if still true after ``hold``.

    The rule tests the metric's latest value or, with ``increase_over``, its increase over that
    window. It applies to the targets of ``job``, or of every job if unset. ``summary`` and
    ``description`` are message templates with ``{job}`` and ``{instance}`` placeholders.
    """

    name: str
    severity: str
    metric: str
    comparison: str
    threshold: float
    hold: timedelta = timedelta(0)
    job: str | None = None
    increase_over: timedelta | None = None
    summary: str = ""
    description: str = ""

    def __post_init__(self) -> None:
        if self.comparison not in _COMPARISONS:
            raise ValueError(
                f"{self.name}: the comparison must be one of {list(_COMPARISONS)}"
            )

    @property
    def reach(self) -> timedelta:
        """The lookback window in which a sample can affect this rule's evaluations."""
        return self.increase_over or timeseries.LOOKBACK

    def watches(self) -> Column:
        """Return a predicate matching rows of the series that this rule monitors."""
        matches_metric = F.col("metric") == self.metric
        return (
            matches_metric
            if self.job is None
            else matches_metric & (F.col("job") == self.job)
        )

    def holds(self) -> Column:
        """Return a predicate matching monitored rows whose ``value`` meets the condition."""
        return self.watches() & _COMPARISONS[self.comparison](
            F.col("value"), self.threshold
        )


# The standard rules for the database servers.
TARGET_DOWN = AlertRule(
    name="ClickHouseDown",
    severity="critical",
    metric=server_metrics.UP,
    comparison="==",
    threshold=0,
    hold=MINUTE,
    job=server_metrics.DATABASE_JOB,
    summary="{instance} does not answer",
    description="Every scrape of this database server has failed for a minute.",
)
HIGH_MEMORY = AlertRule(
    name="ClickHouseHighMemory",
    severity="warning",
    metric=server_metrics.MEMORY,
    comparison=">",
    threshold=server_metrics.MEMORY_LIMIT_BYTES,
    hold=5 * MINUTE,
    summary="{instance} is short of memory",
    description="Its memory use has stayed over the warning level for five minutes.",
)
FAILED_QUERIES = AlertRule(
    name="ClickHouseFailedQueries",
    severity="warning",
    metric=server_metrics.FAILED_QUERIES,
    comparison=">",
    threshold=0,
    increase_over=5 * MINUTE,
    summary="Queries fail on {instance}",
    description="At least one query ended in an error during the past five minutes.",
)
STANDARD_RULES = (TARGET_DOWN, HIGH_MEMORY, FAILED_QUERIES)

#: An additional rule for servers that relay samples from other servers.
RELAY_BACKLOG = AlertRule(
    name="RelayBacklog",
    severity="warning",
    metric=server_metrics.RELAY_QUEUE,
    comparison=">",
    threshold=20,
    hold=5 * MINUTE,
    summary="{instance} is falling behind",
    description="Its relay queue has held over 20 entries for five minutes.",
)


def rules_from_json(text: str) -> list[AlertRule]:
    """Parse a JSON list of objects with :class:`AlertRule` fields. Durations are in seconds."""
    rules = []
    for fields in json.loads(text):
        duration_fields = [name for name in ("hold", "increase_over") if name in fields]
        durations = {name: timedelta(seconds=fields[name]) for name in duration_fields}
        rules.append(AlertRule(**fields | durations))
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a name of its own")
    return rules


def evaluation_grid(samples: DataFrame) -> Grid:
    """Return the grid of rule evaluation timestamps covering ``samples``."""
    return Grid.covering(samples, EVALUATION_INTERVAL)


def series_time_bounds(samples: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return the first and last ``ts`` with a finite value for each monitored series.

    All other samples are grouped together under null labels, so a single scan of the samples serves
    both :func:`evaluation_grid` and :func:`alert_status`.
    """
    is_monitored = _matches_any_rule(rules) & timeseries.is_finite()
    labels = [
        F.when(is_monitored, F.col(name)).alias(name)
        for name in ("metric", "job", "instance")
    ]
    bounds = samples.groupBy(*labels).agg(F.array(F.min("ts"), F.max("ts")).alias("ts"))
    return bounds.withColumn("ts", F.explode("ts"))


def alert_history(
    samples: DataFrame, rules: Sequence[AlertRule], grid: Grid
) -> DataFrame:
    """Return one row per rule, target and evaluation at which the alert was pending or firing."""
    return assign_alert_states(evaluate_rules(samples, rules, grid), rules, grid)


def evaluate_rules(
    samples: DataFrame, rules: Sequence[AlertRule], grid: Grid
) -> DataFrame:
    """Return the true evaluations. Rules with the same ``increase_over`` share a scan."""
    results = []
    for window in dict.fromkeys(rule.increase_over for rule in rules):
        rule_group = [rule for rule in rules if rule.increase_over == window]
        monitored = filter_monitored_samples(samples, rule_group)
        if window is None:
            readings = timeseries.gauge_series(monitored, grid)
        else:
            readings = timeseries.counter_increase(monitored, grid, window)
        results.append(
            _explode_matching_rules(
                readings, {rule: rule.holds() for rule in rule_group}
            )
        )
    return union_all(results).drop("metric")


def filter_monitored_samples(
    samples: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Return the samples monitored by at least one of ``rules``."""
    return samples.filter(_matches_any_rule(rules))


def assign_alert_states(
    evaluations: DataFrame, rules: Sequence[AlertRule], grid: Grid
) -> DataFrame:
    """Add ``active_since`` and the resulting ``state`` to each run of consecutive true evaluations.

    An existing ``active_since`` is forward-filled through the rest of its run.
    """
    if "active_since" not in evaluations.columns:
        evaluations = evaluations.withColumn(
            "active_since", F.lit(None).cast("timestamp")
        )
    labels = {"labels"}.intersection(evaluations.columns)
    by_alert = OrderedGroups([*ALERT_KEY_COLUMNS, *labels], ["ts"])
    by_day = by_alert.cut(evaluations, period_start("ts", DAY), at_most=grid.max_steps)

    ts_micros = F.unix_micros("ts")
    is_consecutive = F.unix_micros("previous_ts").eqNullSafe(
        ts_micros - to_micros(grid.step)
    )
    run_start = F.coalesce("active_since", F.when(~is_consecutive, F.col("ts")))
    runs = by_alert.running_max(
        by_alert.with_previous(by_day, "ts"), "active_since", run_start
    )

    hold = F.coalesce(
        *(F.when(F.col("alert") == rule.name, to_micros(rule.hold)) for rule in rules)
    )
    state = F.when(
        ts_micros - F.unix_micros("active_since") >= hold, "firing"
    ).otherwise("pending")
    return runs.withColumn("state", state).select(*schemas.ALERT.names, *labels)


def alert_status(
    history: DataFrame, time_bounds: DataFrame, rules: Sequence[AlertRule], grid: Grid
) -> DataFrame:
    """Return the state at the last evaluation and a history summary per rule and monitored target.

    The targets come from ``time_bounds``, the output of :func:`series_time_bounds`.
    """
    targets = _explode_matching_rules(
        time_bounds.drop("ts"), {rule: rule.watches() for rule in rules}
    )
    is_latest = F.col("ts") == grid.last_step
    state = F.col("state")
    return (
        union_all([history, targets])
        .groupBy(*ALERT_KEY_COLUMNS)
        .agg(
            F.coalesce(F.max(F.when(is_latest, state)), F.lit("inactive")).alias(
                "state"
            ),
            F.max(F.when(is_latest, F.col("active_since"))).alias("active_since"),
            F.count_if(state == "pending").alias("pending_evaluations"),
            F.count_if(state == "firing").alias("firing_evaluations"),
            F.max(F.when(state == "firing", F.col("ts"))).alias("last_fired_at"),
        )
    )


def alert_episodes(history: DataFrame, grid: Grid) -> DataFrame:
    """Return one row per run of consecutive true evaluations, whether or not the alert fired."""
    return history.groupBy(*ALERT_KEY_COLUMNS, "active_since").agg(
        F.min(F.when(F.col("state") == "firing", F.col("ts"))).alias("fired_at"),
        F.max("ts").alias("last_active_at"),
        F.count("*").alias("evaluations"),
        F.max("value").alias("peak_value"),
        (F.max("ts") == grid.last_step).alias("ongoing"),
    )


def with_annotations(alerts: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Add the ``summary`` and ``description`` of each row's rule, rendered for its target."""

    def render_template(field: str) -> Column:
        templates = (
            F.when(F.col("alert") == rule.name, getattr(rule, field)) for rule in rules
        )
        text = F.coalesce(*templates)
        for label in ("job", "instance"):
            text = F.replace(text, F.lit(f"{{{label}}}"), F.col(label))
        return text

    return alerts.withColumns(
        {field: render_template(field) for field in ("summary", "description")}
    )


def _matches_any_rule(rules: Sequence[AlertRule]) -> Column:
    return reduce(operator.or_, (rule.watches() for rule in rules))


def _explode_matching_rules(
    df: DataFrame, predicates: dict[AlertRule, Column]
) -> DataFrame:
    """Emit each row once per matching rule, adding that rule's name and severity."""
    rule_matches = [
        F.when(predicate, F.struct(F.lit(rule.name), F.lit(rule.severity)))
        for rule, predicate in predicates.items()
    ]
    exploded = df.select(
        "*", F.inline(F.array(*rule_matches)).alias("alert", "severity")
    )
    return exploded.filter("alert IS NOT NULL")
