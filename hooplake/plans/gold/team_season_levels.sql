-- Season averages of each 'team' name, of the 'league' and of the 'cohort' with the most wins.
-- uses: team_game_totals, season_top_teams
SELECT level, game_season, label AS team_full_name,
       avg(ast) AS apg, avg(blk) AS bpg, avg(pts) AS ppg, avg(reb) AS rpg, avg(stl) AS spg,
       avg(turnover) AS tpg, avg(pf) AS pfpg, avg(fgm) AS fgmpg, avg(fga) AS fgapg,
       avg(fg3m) AS fg3mpg, avg(fg3a) AS fg3apg, avg(ftm) AS ftmpg, avg(fta) AS ftapg,
       sum(ftm) / nullif(sum(fta), 0) AS ft_pct,
       sum(fg3m) / nullif(sum(fg3a), 0) AS fg3_pct,
       sum(fgm) / nullif(sum(fga), 0) AS fg_pct
FROM (
    SELECT 'team' AS level, team_full_name AS label, * FROM team_game_totals
    UNION ALL
    SELECT 'league', 'League Overall', * FROM team_game_totals
    UNION ALL
    SELECT 'cohort', 'League Top 5', *
    FROM team_game_totals SEMI JOIN season_top_teams USING (game_season, team_full_name)
)
GROUP BY level, game_season, label
