-- The main fields of the records in the readable pending player files.
-- uses: landed_file_records
SELECT file_path,
       TRY_CAST(record ->> '$.id' AS BIGINT) AS id,
       record ->> '$.first_name' AS first_name,
       record ->> '$.last_name' AS last_name,
       record ->> '$.position' AS position,
       TRY_CAST(record ->> '$.team.id' AS BIGINT) AS team_id,
       record ->> '$.team.full_name' AS team_full_name
FROM landed_file_records
WHERE dataset = 'players'
