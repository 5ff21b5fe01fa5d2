-- The main fields of the landed stat records.
-- uses: landed_stats
SELECT feed, season, snapshot_date,
       TRY_CAST(record ->> '$.id' AS BIGINT) AS id,
       TRY_CAST(record ->> '$.player.id' AS BIGINT) AS player_id,
       TRY_CAST(record ->> '$.game.id' AS BIGINT) AS game_id,
       TRY_CAST(record ->> '$.team.id' AS BIGINT) AS team_id,
       record ->> '$.min' AS min,
       TRY_CAST(record ->> '$.pts' AS BIGINT) AS pts
FROM landed_stats
