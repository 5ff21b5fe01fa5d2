-- The current version of every player-game line.
SELECT * EXCLUDE (ingestion_date), concat_ws('|', player_id, game_id) AS source_key, ingestion_date
FROM stat_history
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingestion_date DESC, id NULLS LAST) = 1
