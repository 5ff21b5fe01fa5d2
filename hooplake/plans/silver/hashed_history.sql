-- The stored versions with their keys and fingerprints.
SELECT *, sha256(concat_ws('|', *COLUMNS(* EXCLUDE (ingestion_date)))) AS hashed
FROM (SELECT *, concat_ws('|', player_id, game_id) AS source_key FROM stat_history)
