-- A season's players with enough games and minutes to be judged.
-- uses: judged_players
SELECT team_full_name_current, player_id, player, gp, mpg, per FROM judged_players WHERE game_season = 2023
