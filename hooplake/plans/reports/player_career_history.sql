-- Every active season of the players with one name.
-- uses: gold_player_stats
SELECT * FROM gold_player_stats WHERE mpg > 2 AND player = 'Tavrin Oskelde'
