-- The raw records that a snapshot file holds more than once.
SELECT file_name, snapshot_date, record.id, record.player.id AS player_id, record.game.id AS game_id, copies
FROM (SELECT file_name, snapshot_date, record, count(*) AS copies FROM stat_records GROUP BY ALL)
WHERE copies > 1
