-- The history that the daily file load builds as the archived files land again, day by day.
-- uses: first_seen_versions
SELECT id, source_key, game_season, team_full_name_current, ingestion_date, hashed
FROM first_seen_versions
WHERE origin = 'files'
