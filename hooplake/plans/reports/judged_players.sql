-- The qualified rows of known seasons, beside their season's median efficiency.
-- uses: gold_player_stats
SELECT *, median(per) OVER (PARTITION BY game_season) AS median_per
FROM gold_player_stats
WHERE game_season IS NOT NULL AND gp >= 5 AND mpg >= 8.5
