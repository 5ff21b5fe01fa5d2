-- The history as it stood at the start of December 2023.
SELECT * FROM stat_history WHERE ingestion_date < TIMESTAMP '2023-12-01'
