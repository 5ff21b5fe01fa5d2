-- How efficiency and the main per-game rates move together, over all active player-seasons.
-- uses: gold_player_stats
WITH metrics AS (
    SELECT unnest(['per', 'apg', 'bpg', 'mpg', 'ppg', 'rpg', 'spg', 'tpg']) AS name, unnest(range(1, 9)) AS position
), active AS (
    SELECT [per, apg, bpg, mpg, ppg, rpg, spg, tpg] AS row_values FROM gold_player_stats WHERE mpg > 2
), paired AS (
    SELECT a.name AS metric_x, b.name AS metric_y, row_values[a.position] AS x, row_values[b.position] AS y
    FROM metrics a JOIN metrics b ON true
    LEFT JOIN active ON row_values[a.position] + row_values[b.position] IS NOT NULL
)
SELECT metric_x, metric_y, count(x) AS n, IF(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM paired
GROUP BY metric_x, metric_y
