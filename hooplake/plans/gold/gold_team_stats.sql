-- The team-season table with its benchmark rows.
-- uses: team_season_levels
SELECT * EXCLUDE (level), concat_ws('|', team_full_name, game_season) AS source_key FROM team_season_levels
