-- The fingerprints that different stored or pending rows share.
-- uses: hashed_history, silver_batch
WITH variants AS (
    SELECT * EXCLUDE (ingestion_date), count(*) AS copies
    FROM (SELECT * FROM hashed_history UNION ALL BY NAME SELECT * FROM silver_batch)
    GROUP BY ALL
)
SELECT hashed, min(source_key) AS source_key, count(*) AS n_variants, sum(copies)::BIGINT AS n_rows
FROM variants
GROUP BY hashed
HAVING count(*) > 1
