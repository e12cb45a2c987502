"""Estimate players' true success rates using empirical Bayes shrinkage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.toolkit.scratch import materialize


def shrink_rates(records: DataFrame) -> DataFrame:
    """Add ``estimated_pct`` to career records: the observed rate, shrunk towards the KPI's mean.

    Between-player variance is estimated per KPI as the observed variance of the rates minus the
    sampling variance. Players with fewer attempts are shrunk more strongly.
    """
    records = materialize(records, "careers")
    attempts = F.col("attempts")
    successes = F.col("successes")
    rate = successes / attempts

    pooled_rate = F.sum(successes) / F.sum(attempts)
    observed_sum_sq = F.sum(successes * rate) - F.sum(successes) * pooled_rate
    noise_sum_sq = F.count("*") * pooled_rate * (1 - pooled_rate)
    priors = records.groupBy("kpi").agg(
        pooled_rate.alias("mean"),
        ((observed_sum_sq - noise_sum_sq) / F.sum(attempts)).alias("spread"),
    )

    mean, variance = F.col("mean"), F.col("spread")
    weight = F.when(
        variance > 0, variance / (variance + mean * (1 - mean) / attempts)
    ).otherwise(0.0)
    estimate = 100 * (mean + weight * (rate - mean))
    # The priors are small enough to broadcast: one row for each of the three KPIs.
    joined = records.join(F.broadcast(priors), "kpi")
    return joined.select(*records.columns, estimate.alias("estimated_pct"))
