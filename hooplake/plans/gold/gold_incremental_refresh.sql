-- The player rows that the newest load adds, removes or updates in a stored table.
-- uses: player_measures, player_measures over history_before_newest_load as earlier_measures
WITH sides AS (
    SELECT *, [gp, min, ast, blk, dreb, oreb, reb, stl, pf, pts, turnover, fga, fgm, fg3a, fg3m, fta, ftm] AS totals
    FROM (SELECT false AS is_after, * FROM earlier_measures UNION ALL SELECT true, * FROM player_measures)
    WHERE grain = 'table'
)
SELECT game_season, team_full_name_current, player_id, player,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(is_after) THEN 'added' ELSE 'removed' END AS change,
       max(gp) FILTER (NOT is_after) AS gp_before, max(gp) FILTER (is_after) AS gp_after,
       max(per) FILTER (NOT is_after) AS per_before, max(per) FILTER (is_after) AS per_after
FROM sides
GROUP BY game_season, team_full_name_current, player_id, player
HAVING count(DISTINCT totals) = count(*)
