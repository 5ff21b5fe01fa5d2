-- A dry run of the checks before a write: each pending load's repeated ids and hashes.
-- uses: silver_batch
SELECT ingestion_date,
       count(*) AS n_rows,
       count(DISTINCT [id]) AS n_ids,
       count(hashed) - count(DISTINCT hashed) AS repeated_hashes,
       n_rows = n_ids AS accepted
FROM silver_batch
GROUP BY ingestion_date
