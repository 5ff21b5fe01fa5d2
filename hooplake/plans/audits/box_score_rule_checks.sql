-- The current lines with missing keys or impossible arithmetic.
-- uses: latest_stat_lines
SELECT player_id, game_id, id, rule_name
FROM (
    SELECT player_id, game_id, id,
           id IS NULL OR game_id IS NULL OR game_season IS NULL OR team_id IS NULL AS missing_key,
           pts != 2 * fgm::BIGINT + fg3m + ftm AS points,
           reb != oreb::BIGINT + dreb AS rebounds,
           fgm > fga OR fg3m > fg3a OR ftm > fta OR fg3m > fgm AS shots,
           least(min, ast, blk, dreb, oreb, reb, stl, pf, pts, turnover, fga, fgm, fg3a, fg3m, fta, ftm) < 0 AS negative
    FROM latest_stat_lines
) UNPIVOT (broken FOR rule_name IN (missing_key, points, rebounds, shots, negative))
WHERE broken
