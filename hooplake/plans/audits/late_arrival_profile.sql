-- How long after a game its lines first arrive, and how often they are revised.
WITH first_versions AS (
    SELECT *, max(ingestion_date) OVER (PARTITION BY player_id, game_id) > ingestion_date AS revised
    FROM stat_history
    WHERE game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY ingestion_date, id NULLS LAST) = 1
)
SELECT game_season,
       (ingestion_date::DATE - TRY_CAST(regexp_extract(game_date, '^\d{4}-\d\d-\d\d') AS DATE))::INT AS lag_days,
       count(*) AS n_lines,
       count(*) FILTER (revised) AS n_revised
FROM first_versions
GROUP BY ALL
