-- The player-season table.
-- uses: player_measures
SELECT game_season, team_full_name_current, player_id, player, concat_ws('|', player_id, game_season) AS source_key,
       gp, apg, bpg, mpg, ppg, rpg, spg, tpg, pfpg, fgmpg, fgapg, fg_pct, fg3mpg, fg3apg, fg3_pct,
       ftmpg, ftapg, ft_pct, per, ts, ato, efg
FROM player_measures
WHERE grain = 'table'
