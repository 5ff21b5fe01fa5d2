-- The main fields of the records in the readable pending stat files.
-- uses: landed_file_records
SELECT file_path,
       TRY_CAST(record ->> '$.id' AS BIGINT) AS id,
       record ->> '$.min' AS min,
       TRY_CAST(record ->> '$.pts' AS BIGINT) AS pts,
       TRY_CAST(record ->> '$.fg_pct' AS DOUBLE) AS fg_pct,
       TRY_CAST(record ->> '$.game.id' AS BIGINT) AS game_id,
       TRY_CAST(record ->> '$.game.season' AS BIGINT) AS game_season,
       record ->> '$.game.time' AS game_time,
       TRY_CAST(record ->> '$.player.id' AS BIGINT) AS player_id,
       record ->> '$.player.last_name' AS player_last_name,
       record ->> '$.team.full_name' AS team_full_name
FROM landed_file_records
WHERE dataset = 'stats'
