-- The period in which each stored version was the current one.
SELECT player_id, game_id, id, pts,
       (row_number() OVER versions)::INT AS version_no,
       ingestion_date AS valid_from,
       lead(ingestion_date) OVER versions AS valid_to,
       valid_to IS NULL AS is_current
FROM stat_history
WINDOW versions AS (PARTITION BY player_id, game_id ORDER BY ingestion_date, id DESC NULLS FIRST)
