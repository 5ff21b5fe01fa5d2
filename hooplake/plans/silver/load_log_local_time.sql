-- Each load with its local time and its counts of new and revised lines.
SELECT ingestion_date,
       (ingestion_date AT TIME ZONE 'UTC') AT TIME ZONE 'America/Edmonton' AS local_time,
       count(*) AS n_rows,
       count(*) FILTER (ingestion_date = first_load) AS n_new,
       count(*) FILTER (ingestion_date > first_load) AS n_revised
FROM (SELECT ingestion_date, min(ingestion_date) OVER (PARTITION BY player_id, game_id) AS first_load FROM stat_history)
GROUP BY ingestion_date
