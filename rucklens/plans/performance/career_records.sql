-- uses: attempts_by_kpi
SELECT player_id, kpi, count(*) AS attempts, count(*) FILTER (successful) AS successes
FROM attempts_by_kpi
GROUP BY ALL
