-- Every team id with each of its names, and when that name was in use.
SELECT team_id, team_full_name, min(ingestion_date) AS first_used, max(ingestion_date) AS last_used
FROM stat_history
WHERE team_id IS NOT NULL AND team_full_name IS NOT NULL
GROUP BY ALL
