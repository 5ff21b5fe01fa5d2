-- Nulls and blanks in every stored column, by season.
SELECT season AS game_season, column_name,
       count(*) AS n_rows,
       count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (regexp_full_match(value, ' *')) AS n_blank,
       n_null / n_rows AS null_share
FROM (SELECT game_season AS season, COLUMNS(* EXCLUDE (ingestion_date))::VARCHAR FROM stat_history)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (season))))
GROUP BY season, column_name
