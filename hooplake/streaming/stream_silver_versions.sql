-- Each fingerprint with the first row that gave it.
-- uses: silver_batch
SELECT hashed, id, source_key, ingestion_date
FROM silver_batch
QUALIFY row_number() OVER (PARTITION BY hashed ORDER BY ingestion_date, id NULLS LAST, source_key) = 1
