-- The versions added by a merge that also records corrections that were taken back.
-- uses: hashed_history, batch_rows
WITH sightings AS (
    SELECT false AS pending, id, source_key, ingestion_date, hashed FROM hashed_history
    UNION ALL
    SELECT true, id, source_key, ingestion_date, hashed FROM batch_rows WHERE origin = 'snapshots' AND accepted
)
SELECT id, source_key, ingestion_date, hashed,
       row_number() OVER (PARTITION BY id, hashed ORDER BY pending, ingestion_date) > 1 AS is_revert
FROM sightings
QUALIFY pending AND hashed IS DISTINCT FROM lag(hashed) OVER (PARTITION BY id ORDER BY pending, ingestion_date)
