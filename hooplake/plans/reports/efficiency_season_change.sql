-- Each player's efficiency and standing beside last season's, to tell a bad year from a trend.
-- uses: player_measures
WITH kept AS (
    SELECT player_id, game_season, per,
           (rank() OVER (PARTITION BY game_season ORDER BY per::VARCHAR::DECIMAL(38, 8)) - 1)
           / count(*) OVER (PARTITION BY game_season) AS standing
    FROM player_measures
    WHERE grain = 'season' AND game_season IS NOT NULL AND per IS NOT NULL AND gp >= 5 AND mpg >= 8.5
)
SELECT kept.*, earlier.per AS previous_per, earlier.standing AS previous_standing
FROM kept
LEFT JOIN kept earlier ON earlier.player_id = kept.player_id AND earlier.game_season = kept.game_season::BIGINT - 1
