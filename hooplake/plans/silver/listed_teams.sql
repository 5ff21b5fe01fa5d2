-- The team with which each player record lists its player.
-- uses: raw_records
SELECT origin, snapshot_date, record ->> '$.id' AS player_id, record ->> '$.team.full_name' AS team_full_name_current
FROM raw_records
WHERE dataset = 'players'
