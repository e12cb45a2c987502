-- uses: attempts_by_kpi
WITH results AS (
    SELECT *, unnest(['gain_line', 'offload', 'tackle']) AS kpi
    FROM (SELECT DISTINCT match_id, season, home_score, away_score FROM matches)
), sides AS (
    SELECT match_id, kpi, team_id, count(*) AS attempts,
           round_even(100 * count(*) FILTER (successful) / count(*) * 100, 0) / 100 AS pct
    FROM attempts_by_kpi
    GROUP BY ALL
)
SELECT results.*,
       coalesce(home.attempts, 0) AS home_attempts, coalesce(home.pct, 0) AS home_pct,
       coalesce(away.attempts, 0) AS away_attempts, coalesce(away.pct, 0) AS away_pct
FROM results
LEFT JOIN (SELECT * FROM sides WHERE team_id = 1) AS home USING (match_id, kpi)
LEFT JOIN (SELECT * FROM sides WHERE team_id = 2) AS away USING (match_id, kpi)
