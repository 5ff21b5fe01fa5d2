-- Efficiency and minutes of a team's active players.
-- uses: gold_player_stats
SELECT team_full_name_current, player_id, player, per, mpg
FROM gold_player_stats
WHERE mpg > 2 AND game_season = 2023 AND team_full_name_current = 'Quorvane Wayfarers'
