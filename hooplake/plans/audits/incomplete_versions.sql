-- The stored versions that lack one of the values by which the season tables are grouped.
SELECT ingestion_date, id, player_id, game_id, game_season, team_id, team_full_name, team_full_name_current
FROM stat_history
WHERE game_id IS NULL OR game_season IS NULL OR team_id IS NULL
   OR team_full_name IS NULL OR team_full_name_current IS NULL
