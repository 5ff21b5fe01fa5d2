-- One team's players below the league's median efficiency.
-- uses: below_median_players
SELECT * EXCLUDE (game_season)
FROM below_median_players
WHERE game_season = 2023 AND team_full_name_current = 'Quorvane Wayfarers'
