-- uses: match_report
SELECT season, kpi,
       count(*) AS reports,
       count(*) FILTER (edge <> 0 AND margin <> 0) AS decided,
       count(*) FILTER (edge <> 0 AND sign(edge) = sign(margin)) AS leader_won,
       if(count(DISTINCT edge) > 1 AND count(DISTINCT margin) > 1, corr(edge, margin), NULL)
           AS correlation
FROM (
    SELECT *, round(100 * (home_pct - away_pct)) AS edge, home_score::BIGINT - away_score AS margin
    FROM match_report
    WHERE home_attempts > 0 AND away_attempts > 0
)
GROUP BY season, kpi
