-- Each player's scoring and efficiency over their last five games, after every game.
-- uses: player_measures
SELECT player_id, game_id, game_season, game_day, gp AS n_games, ppg AS form_ppg, per AS form_per
FROM player_measures
WHERE grain = 'recent'
