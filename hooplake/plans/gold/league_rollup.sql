-- Per-game team averages by division, conference and league.
-- uses: latest_stat_lines
WITH team_games AS (
    SELECT game_season, team_conference, team_division, sum(COLUMNS(['pts', 'reb', 'ast', 'fgm', 'fga']))
    FROM latest_stat_lines
    GROUP BY game_season, team_conference, team_division, team_id, game_id
)
SELECT ['division', 'conference', 'league'][1 + grouping(team_conference) + grouping(team_division)] AS level,
       game_season, team_conference, team_division, count(*) AS team_games,
       avg(pts) AS ppg, avg(reb) AS rpg, avg(ast) AS apg, sum(fgm) / nullif(sum(fga), 0) AS fg_pct
FROM team_games
GROUP BY game_season, ROLLUP (team_conference, team_division)
