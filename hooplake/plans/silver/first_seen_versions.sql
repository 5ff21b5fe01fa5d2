-- What each origin's accepted loads would store in an empty history.
-- uses: batch_rows
SELECT * EXCLUDE (id_uses, accepted)
FROM batch_rows
WHERE accepted
QUALIFY ingestion_date = min(ingestion_date) OVER (PARTITION BY origin, hashed)
