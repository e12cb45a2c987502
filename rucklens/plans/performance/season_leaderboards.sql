-- uses: attempts_by_kpi
SELECT competition, season, kpi,
       row_number() OVER (
           PARTITION BY competition, season, kpi
           ORDER BY successes / attempts DESC, attempts DESC, player_id
       )::INTEGER AS row_no,
       player_id, attempts, successes, 100 * successes / attempts AS success_pct
FROM (
    SELECT competition, season, kpi, player_id,
           count(*) AS attempts, count(*) FILTER (successful) AS successes
    FROM attempts_by_kpi
    JOIN (SELECT DISTINCT match_id, competition, season FROM matches) USING (match_id)
    GROUP BY ALL
)
WHERE attempts >= 10
QUALIFY row_no <= 10
