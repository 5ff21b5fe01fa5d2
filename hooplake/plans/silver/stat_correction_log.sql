-- Every corrected stat and score, with its old and its new value.
WITH fields AS (
    SELECT id, ingestion_date, game_status, column_name, value
    FROM stat_history UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        min, ast, blk, dreb, oreb, reb, stl, pf, pts, turnover, fga, fgm, fg3a, fg3m, fta, ftm,
        game_home_team_score, game_visitor_team_score
    ))
    WHERE id IS NOT NULL
)
SELECT id, ingestion_date AS changed_at, column_name,
       lag(value) OVER versions AS old_value,
       value AS new_value,
       coalesce(lag(game_status) OVER versions = 'Final', false) AS after_final
FROM fields
WINDOW versions AS (PARTITION BY id, column_name ORDER BY ingestion_date)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
