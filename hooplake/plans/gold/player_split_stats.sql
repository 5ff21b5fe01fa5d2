-- Player seasons split by the team played for and by regular or post-season.
-- uses: player_measures
SELECT player_id, game_season, team_id, game_postseason, gp, mpg, ppg, per, efg, ts_standard
FROM player_measures
WHERE grain = 'split'
