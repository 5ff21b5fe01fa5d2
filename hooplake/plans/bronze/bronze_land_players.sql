-- The main fields of the landed player records.
-- uses: landed_players
SELECT feed, snapshot_date,
       TRY_CAST(record ->> '$.id' AS BIGINT) AS id,
       record ->> '$.first_name' AS first_name,
       record ->> '$.last_name' AS last_name,
       TRY_CAST(record ->> '$.team.id' AS BIGINT) AS team_id,
       record ->> '$.team.full_name' AS team_full_name
FROM landed_players
