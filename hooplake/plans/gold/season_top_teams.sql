-- The five teams behind each season's top-five benchmark.
WITH scorelines AS (
    SELECT DISTINCT game_season, game_id,
           game_home_team_id, game_home_team_score, game_visitor_team_id, game_visitor_team_score
    FROM stat_history
), names AS (
    SELECT DISTINCT team_id, team_full_name FROM stat_history
)
SELECT game_season,
       row_number() OVER (
           PARTITION BY game_season ORDER BY count(game_id) DESC, team_id, team_full_name NULLS LAST
       )::INT AS place,
       team_id, team_full_name, count(game_id) AS wins
FROM scorelines
JOIN names ON team_id = IF(game_home_team_score > game_visitor_team_score, game_home_team_id, game_visitor_team_id)
GROUP BY game_season, team_id, team_full_name
QUALIFY place <= 5
