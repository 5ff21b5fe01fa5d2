-- Stat and player records as JSON, by origin: parsed 'snapshots', landed 'files' or downloaded 'pages'.
-- uses: landed_file_records, landed_stats, landed_players
SELECT 'snapshots' AS origin, 'stats' AS dataset, snapshot_date, to_json(record) AS record FROM stat_records
UNION ALL SELECT 'snapshots', 'players', snapshot_date, to_json(record) FROM player_records
UNION ALL SELECT 'files', dataset, modified_at::DATE, record FROM landed_file_records
UNION ALL SELECT 'pages', 'stats', snapshot_date, record FROM landed_stats
UNION ALL SELECT 'pages', 'players', snapshot_date, record FROM landed_players
