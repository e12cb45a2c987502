-- uses: career_records
WITH rates AS (
    SELECT *, successes / attempts AS rate,
           sum(successes) OVER (PARTITION BY kpi) / sum(attempts) OVER (PARTITION BY kpi) AS mean
    FROM career_records
), spreads AS (
    SELECT *,
           sum(attempts * (rate - mean) ^ 2 - mean * (1 - mean)) OVER (PARTITION BY kpi)
               / sum(attempts) OVER (PARTITION BY kpi) AS spread
    FROM rates
)
SELECT player_id, kpi, attempts, successes,
       100 * (mean + (rate - mean)
                     * if(spread > 0, spread / (spread + mean * (1 - mean) / attempts), 0))
           AS estimated_pct
FROM spreads
