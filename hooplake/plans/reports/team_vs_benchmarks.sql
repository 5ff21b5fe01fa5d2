-- A team's season averages beside the league's and the top five's.
-- uses: gold_team_stats
SELECT * FROM gold_team_stats
WHERE game_season = 2023 AND team_full_name IN ('Quorvane Wayfarers', 'League Overall', 'League Top 5')
