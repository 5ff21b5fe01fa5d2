-- The player measures at each grain: rows of the player 'table', whole 'season's, 'split's by team
-- and phase, and the 'recent' five games at every dated line.
-- uses: latest_stat_lines
WITH lines AS (
    SELECT *, concat_ws(' ', player_first_name, player_last_name) AS player,
           TRY_CAST(regexp_extract(game_date, '^\d{4}-\d\d-\d\d') AS DATE) AS game_day
    FROM latest_stat_lines
), totals AS (
    SELECT CASE WHEN grouping(player) = 0 THEN 'table'
                WHEN grouping(team_id) = 0 THEN 'split'
                ELSE 'season' END AS grain,
           player_id, game_season, team_full_name_current, player, team_id, game_postseason,
           count(game_id) AS gp,
           sum(COLUMNS('^(min|ast|blk|[do]?reb|stl|pf|pts|turnover|(fg|fg3|ft)[am])$'))::DOUBLE
    FROM lines
    GROUP BY player_id, game_season, GROUPING SETS ((team_full_name_current, player), (team_id, game_postseason), ())
    UNION ALL BY NAME
    SELECT 'recent' AS grain, player_id, game_season, game_id, game_day,
           count(*) OVER last_five AS gp,
           (sum(COLUMNS('^(min|ast|blk|[do]?reb|stl|pf|pts|turnover|(fg|fg3|ft)[am])$')) OVER last_five)::DOUBLE
    FROM lines
    WHERE game_id IS NOT NULL AND game_season IS NOT NULL AND game_day IS NOT NULL
    WINDOW last_five AS (PARTITION BY player_id, game_season ORDER BY game_day, game_id ROWS 4 PRECEDING)
)
SELECT *,
       ast / nullif(gp, 0) AS apg, blk / nullif(gp, 0) AS bpg, min / nullif(gp, 0) AS mpg,
       pts / nullif(gp, 0) AS ppg, reb / nullif(gp, 0) AS rpg, stl / nullif(gp, 0) AS spg,
       turnover / nullif(gp, 0) AS tpg, pf / nullif(gp, 0) AS pfpg,
       fgm / nullif(gp, 0) AS fgmpg, fga / nullif(gp, 0) AS fgapg, fgm / nullif(fga, 0) AS fg_pct,
       fg3m / nullif(gp, 0) AS fg3mpg, fg3a / nullif(gp, 0) AS fg3apg, fg3m / nullif(fg3a, 0) AS fg3_pct,
       ftm / nullif(gp, 0) AS ftmpg, fta / nullif(gp, 0) AS ftapg, ftm / nullif(fta, 0) AS ft_pct,
       (85.910 * fgm + 53.897 * stl + 51.757 * fg3m + 46.845 * ftm + 39.190 * blk + 39.190 * oreb
        + 34.677 * ast + 14.707 * dreb - 17.174 * pf - 20.091 * (fta - ftm) - 39.190 * (fga - fgm)
        - 53.897 * turnover) / nullif(min, 0) AS per,
       pts / nullif(2 * fga + 0.44 * fta, 0) AS ts,
       pts / nullif(2 * (fga + 0.44 * fta), 0) AS ts_standard,
       ast / nullif(turnover, 0) AS ato,
       (fgm + 0.5 * fg3m) / nullif(fga, 0) AS efg
FROM totals
