"""Head-to-head KPI comparisons between the home and away sides of a match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rucklens.functions.events import AWAY, HOME
from rucklens.functions.kpis import (
    COUNT_COLUMNS,
    KPIS,
    count_kpis,
    to_basis_points,
    success_pct,
)

SIDES = {"home": HOME, "away": AWAY}


def match_report(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Report both sides' attempts and success percentages per distinct match result and KPI.

    Values default to 0 when there are no events.
    """
    agg_exprs, kpi_structs = [], []
    for kpi in KPIS:
        fields = [F.lit(kpi.name).alias("kpi")]
        for side, team_id in SIDES.items():
            attempts = f"{side}_{kpi.attempts}"
            successes = f"{side}_{kpi.successes}"
            is_side = F.col("team_id") == team_id
            agg_exprs.append(F.count_if(is_side & kpi.is_attempt()).alias(attempts))
            agg_exprs.append(F.count_if(is_side & kpi.is_success()).alias(successes))
            fields.append(F.zeroifnull(attempts).alias(f"{side}_attempts"))
            fields.append(
                success_pct(F.col(successes), F.col(attempts)).alias(f"{side}_pct")
            )
        kpi_structs.append(F.struct(*fields))

    results = matches.select(
        "match_id", "season", "home_score", "away_score"
    ).distinct()
    joined = results.join(
        events.groupBy("match_id").agg(*agg_exprs), "match_id", "left"
    )
    return joined.select(*results.columns, F.inline(F.array(*kpi_structs)))


def correlate_kpis_with_results(report: DataFrame) -> DataFrame:
    """Correlate the home-away KPI difference with the final score margin, per season and KPI.

    ``report`` comes from :func:`match_report`. Only matches where both sides had attempts
    are included. The correlation is null if the difference or the margin is constant.
    """
    kpi_diff, margin = F.col("edge"), F.col("margin")
    differences = report.filter("home_attempts > 0 AND away_attempts > 0").withColumns(
        {
            "edge": to_basis_points(F.col("home_pct"))
            - to_basis_points(F.col("away_pct")),
            "margin": F.col("home_score").cast("long") - F.col("away_score"),
        }
    )
    has_variance = (F.min(kpi_diff) < F.max(kpi_diff)) & (F.min(margin) < F.max(margin))
    pearson = F.covar_pop(kpi_diff, margin) / F.sqrt(
        F.var_pop(kpi_diff) * F.var_pop(margin)
    )
    return differences.groupBy("season", "kpi").agg(
        F.count("*").alias("reports"),
        F.count_if(kpi_diff * margin != 0).alias("decided"),
        F.count_if(kpi_diff * margin > 0).alias("leader_won"),
        F.when(has_variance, pearson).alias("correlation"),
    )


def match_timeline(events: DataFrame) -> DataFrame:
    """Compute each side's cumulative KPIs up to and including each logged minute.

    The window runs over per-minute aggregates, so its cost is independent of the event count.
    """
    side_key = ["match_id", "team_id"]
    minute_counts = events.groupBy(*side_key, "minute").agg(
        F.count("*").alias("events"), *count_kpis()
    )
    window = (
        Window.partitionBy(*side_key)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {name: F.sum(name).over(window) for name in COUNT_COLUMNS}
    return minute_counts.withColumns(
        running_totals | {"events_so_far": F.sum("events").over(window)}
    ).select(
        *side_key,
        "minute",
        "events",
        "events_so_far",
        *(kpi.percentage() for kpi in KPIS),
    )
