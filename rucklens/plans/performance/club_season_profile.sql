-- uses: scored_events
WITH sides AS (
    SELECT match_id, competition, season, 1 AS team_id, home_team_id AS club_id FROM matches
    UNION
    SELECT match_id, competition, season, 2, away_team_id FROM matches
)
SELECT competition, season, club_id,
       count(DISTINCT (match_id, team_id)) AS matches_tagged,
       count(*) FILTER (carried) AS carry_attempts,
       count(*) FILTER (crossed) AS gain_line_wins,
       round_even(100 * gain_line_wins / greatest(carry_attempts, 1) * 100, 0) / 100
           AS gain_line_success_pct,
       count(*) FILTER (offloaded) AS offload_attempts,
       count(*) FILTER (offload_held) AS offload_successes,
       round_even(100 * offload_successes / greatest(offload_attempts, 1) * 100, 0) / 100
           AS offload_success_pct,
       count(*) FILTER (tackled) AS tackle_attempts,
       count(*) FILTER (tackle_made) AS tackle_successes,
       round_even(100 * tackle_successes / greatest(tackle_attempts, 1) * 100, 0) / 100
           AS tackle_completion_pct,
       count(*) FILTER (event_type = 'lineout') AS lineout_attempts,
       count(*) FILTER (event_type = 'lineout' AND outcome = 'success') AS lineout_successes,
       round_even(100 * lineout_successes / greatest(lineout_attempts, 1) * 100, 0) / 100
           AS lineout_success_pct,
       count(*) FILTER (event_type = 'scrum') AS scrum_attempts,
       count(*) FILTER (event_type = 'scrum' AND outcome = 'success') AS scrum_successes,
       round_even(100 * scrum_successes / greatest(scrum_attempts, 1) * 100, 0) / 100
           AS scrum_success_pct,
       count(*) FILTER (event_type = 'penalty_won') AS penalties_won,
       count(*) FILTER (event_type = 'penalty_conceded') AS penalties_conceded
FROM scored_events JOIN sides USING (match_id, team_id)
GROUP BY competition, season, club_id
