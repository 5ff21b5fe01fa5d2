-- Every stored version after the pending loads were checked and merged into the history.
-- uses: hashed_history, first_seen_versions
SELECT id, source_key, game_season, ingestion_date, hashed FROM hashed_history
UNION ALL
SELECT id, source_key, game_season, ingestion_date, hashed
FROM first_seen_versions
WHERE origin = 'snapshots' AND hashed NOT IN (SELECT hashed FROM hashed_history)
