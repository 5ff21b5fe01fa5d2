-- A season's league report from the stored player table, with all its sections in one table.
-- uses: gold_player_upsert
WITH active AS (
    SELECT *, [per, apg, bpg, mpg, ppg, rpg, spg, tpg] AS row_values FROM gold_player_upsert WHERE mpg > 2
), metrics AS (
    SELECT unnest(['per', 'apg', 'bpg', 'mpg', 'ppg', 'rpg', 'spg', 'tpg']) AS name, unnest(range(1, 9)) AS position
), spreads AS (
    SELECT name, [count(x), avg(x), stddev_samp(x), min(x), max(x)] AS figures
    FROM (
        SELECT name, IF(name = 'gp', gp, mpg) AS x
        FROM (VALUES ('mpg'), ('gp')) measured(name) LEFT JOIN active ON game_season = 2023
    )
    GROUP BY name
), paired AS (
    SELECT a.name AS metric_x, b.name AS metric_y, row_values[a.position] AS x, row_values[b.position] AS y
    FROM metrics a JOIN metrics b ON true
    LEFT JOIN active ON row_values[a.position] + row_values[b.position] IS NOT NULL
), judged AS (
    SELECT *, per < median(per) OVER () AS below
    FROM gold_player_upsert
    WHERE game_season = 2023 AND gp >= 5 AND mpg >= 8.5
), choices AS (
    SELECT DISTINCT 'team_choice' AS list_name, team_full_name_current AS choice
    FROM judged
    WHERE below AND team_full_name_current IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'player_choice', player FROM judged WHERE below AND team_full_name_current = 'Quorvane Wayfarers'
    UNION ALL
    SELECT 'player_choice', 'placeholder'
)
SELECT 'summary' AS section, name AS item, unnest(['n', 'mean', 'stddev', 'min_value', 'max_value']) AS detail,
       NULL::VARCHAR AS team, unnest(figures) AS figure
FROM spreads
UNION ALL
SELECT 'correlation', metric_x, metric_y, NULL, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL)
FROM paired
GROUP BY metric_x, metric_y
UNION ALL
SELECT 'qualified', player_id, player, team_full_name_current, per FROM judged
UNION ALL
SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY choice))::VARCHAR, choice, NULL, NULL FROM choices
