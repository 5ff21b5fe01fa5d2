-- How minutes and games are spread over a season's active players.
-- uses: gold_player_stats
WITH active AS (SELECT mpg, gp::DOUBLE AS gp FROM gold_player_stats WHERE mpg > 2 AND game_season = 2023)
SELECT 'mpg' AS metric, count(mpg) AS n, avg(mpg) AS mean, stddev_samp(mpg) AS stddev,
       min(mpg) AS min_value, max(mpg) AS max_value
FROM active
UNION ALL
SELECT 'gp', count(gp), avg(gp), stddev_samp(gp), min(gp), max(gp) FROM active
