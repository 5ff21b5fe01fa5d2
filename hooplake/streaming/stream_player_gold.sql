-- The live player table after the whole history has streamed in, in no particular order.
-- uses: gold_player_stats
SELECT game_season, team_full_name_current, player_id, player, gp, mpg, ppg, per FROM gold_player_stats
