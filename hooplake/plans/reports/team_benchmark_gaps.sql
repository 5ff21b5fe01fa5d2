-- Every team against both benchmarks on every measure, with its place.
-- uses: team_season_levels
WITH measured AS (
    SELECT * FROM team_season_levels
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (level, game_season, team_full_name))))
)
SELECT game_season, team.team_full_name, metric, team.value AS team_value,
       team.value / nullif(league.value, 0) AS league_ratio,
       team.value / nullif(cohort.value, 0) AS top5_ratio,
       CASE WHEN team.value IS NOT NULL
            THEN rank() OVER (PARTITION BY game_season, metric ORDER BY team.value DESC NULLS LAST)::INT END AS place
FROM measured team
LEFT JOIN (SELECT * FROM measured WHERE level = 'league') league USING (game_season, metric)
LEFT JOIN (SELECT * FROM measured WHERE level = 'cohort') cohort USING (game_season, metric)
WHERE team.level = 'team' AND game_season IS NOT NULL AND team.team_full_name IS NOT NULL
