-- Every game with its newest score, its winner, and whether it is decided.
SELECT game_id, game_season,
       TRY_CAST(regexp_extract(game_date, '^\d{4}-\d\d-\d\d') AS DATE) AS game_day,
       game_status, game_home_team_id, game_home_team_score, game_visitor_team_id, game_visitor_team_score,
       IF(game_home_team_score > game_visitor_team_score, game_home_team_id, game_visitor_team_id) AS winner_team_id,
       coalesce(
           game_status = 'Final' AND game_season IS NOT NULL AND game_home_team_id != game_visitor_team_id
           AND game_home_team_score != game_visitor_team_score,
           false
       ) AS decided
FROM stat_history
WHERE game_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY ingestion_date DESC, id NULLS LAST) = 1
