-- Whether each pending load would pass the check that gates writes to the history.
-- uses: silver_batch
SELECT snapshot_date,
       count(hashed) AS n_rows,
       count(DISTINCT [id]) FILTER (hashed IS NOT NULL) AS n_ids,
       n_rows = n_ids AS is_unique
FROM (SELECT DISTINCT snapshot_date FROM stat_records)
LEFT JOIN silver_batch ON ingestion_date = snapshot_date
GROUP BY snapshot_date
