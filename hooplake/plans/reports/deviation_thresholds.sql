-- Qualifying bounds derived from each season's own data, against the fixed ones.
-- uses: gold_player_stats
WITH active AS (
    SELECT * FROM gold_player_stats WHERE mpg > 2 AND game_season IS NOT NULL
), bounds AS (
    SELECT game_season, avg(gp) - stddev_samp(gp) AS min_gp, avg(mpg) - stddev_samp(mpg) AS min_mpg
    FROM active
    GROUP BY game_season
)
SELECT game_season, count(*) AS n_active, min_gp, min_mpg,
       count(*) FILTER (gp >= min_gp - 1e-9 AND mpg >= min_mpg - 1e-9) AS n_derived,
       count(*) FILTER (gp >= 5 AND mpg >= 8.5) AS n_fixed
FROM active JOIN bounds USING (game_season)
GROUP BY ALL
