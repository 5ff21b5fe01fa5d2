-- The teams and players that a reader of the report can pick from.
-- uses: below_median_players, team_efficiency_report
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY choice)::INT AS place, choice
FROM (
    SELECT DISTINCT 'team' AS list_name, team_full_name_current AS choice
    FROM below_median_players
    WHERE game_season = 2023 AND team_full_name_current IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'player', player FROM team_efficiency_report
    UNION ALL
    SELECT 'player', 'placeholder'
)
