WITH results AS (
    SELECT DISTINCT ON (match_id) *, home_score::INTEGER - away_score AS margin
    FROM matches
    ORDER BY match_date DESC, home_score DESC, away_score DESC, home_team_id DESC, away_team_id DESC,
             competition DESC, season DESC
), outings AS (
    SELECT competition, season, home_team_id AS club_id, margin FROM results
    UNION ALL
    SELECT competition, season, away_team_id, -margin FROM results
)
SELECT competition, season, club_id,
       count(*) FILTER (margin > 0) AS won,
       count(*) FILTER (margin = 0) AS drawn,
       count(*) FILTER (margin < 0) AS lost,
       sum(margin)::BIGINT AS score_difference,
       4 * won + 2 * drawn + count(*) FILTER (margin BETWEEN -7 AND -1) AS table_points,
       rank() OVER (
           PARTITION BY competition, season ORDER BY table_points DESC, score_difference DESC
       )::INTEGER AS place
FROM outings
GROUP BY competition, season, club_id
