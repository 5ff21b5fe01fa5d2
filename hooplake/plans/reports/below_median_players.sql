-- The qualified players of every season and team who are less efficient than their season's median.
-- uses: judged_players
SELECT game_season, team_full_name_current, player_id, player, per, mpg, median_per
FROM judged_players
WHERE per < median_per
