-- uses: career_records
SELECT player_id, position, kpi, attempts, successes,
       100 * successes / attempts AS success_pct,
       median(success_pct) OVER peers AS position_median_pct,
       (rank() OVER (peers ORDER BY success_pct) - 1) / count(*) OVER peers AS share_below
FROM career_records JOIN (SELECT DISTINCT player_id, position FROM players) USING (player_id)
WINDOW peers AS (PARTITION BY position, kpi)
