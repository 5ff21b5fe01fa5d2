-- Both sides of every decided game.
-- uses: game_results
SELECT game_id, game_season, game_day, 'home' AS side,
       game_home_team_id AS team_id, game_visitor_team_id AS opponent_id,
       game_home_team_score AS score, game_home_team_score::BIGINT - game_visitor_team_score AS margin
FROM game_results WHERE decided
UNION ALL
SELECT game_id, game_season, game_day, 'visitor', game_visitor_team_id, game_home_team_id,
       game_visitor_team_score, game_visitor_team_score::BIGINT - game_home_team_score
FROM game_results WHERE decided
