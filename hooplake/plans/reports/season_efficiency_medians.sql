-- The bar that the reports use: each season's exact median efficiency among qualified players.
-- uses: judged_players
SELECT DISTINCT game_season, median_per FROM judged_players WHERE median_per IS NOT NULL
