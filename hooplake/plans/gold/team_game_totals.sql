-- One box score per team and game.
-- uses: latest_stat_lines
SELECT game_season, team_id, team_full_name, game_id,
       sum(COLUMNS(* EXCLUDE (game_season, team_id, team_full_name, game_id)))::BIGINT
FROM (
    SELECT game_season, team_id, team_full_name, game_id,
           ast, blk, pts, reb, stl, turnover, pf, fgm, fga, fg3m, fg3a, ftm, fta
    FROM latest_stat_lines
)
GROUP BY game_season, team_id, team_full_name, game_id
