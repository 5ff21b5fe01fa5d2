-- Each season's top ten in efficiency, points, rebounds, assists, steals and blocks.
-- uses: judged_players
SELECT game_season, metric,
       row_number() OVER (
           PARTITION BY game_season, metric
           ORDER BY metric_value DESC, player_id, team_full_name_current NULLS LAST, player
       )::INT AS place,
       player_id, player, team_full_name_current, metric_value
FROM judged_players UNPIVOT (metric_value FOR metric IN (per, ppg, rpg, apg, spg, bpg))
QUALIFY place <= 10
