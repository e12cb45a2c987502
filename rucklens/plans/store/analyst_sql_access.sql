-- uses: rostered_events
SELECT team_name, position_group,
       count(DISTINCT player_id) AS players,
       count(DISTINCT match_id) AS matches,
       count(*) FILTER (carried) AS carry_attempts,
       count(*) FILTER (crossed) AS gain_line_wins
FROM rostered_events
GROUP BY ALL
