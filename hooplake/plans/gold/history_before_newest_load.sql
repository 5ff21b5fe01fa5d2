-- The history without its newest load.
SELECT * FROM stat_history WHERE ingestion_date < (SELECT max(ingestion_date) FROM stat_history)
