-- The 100 newest stored versions.
SELECT row_number() OVER (ORDER BY ingestion_date DESC, id NULLS LAST)::INT AS place,
       id, player_id, game_id, team_full_name, min, pts, ingestion_date
FROM stat_history
QUALIFY place <= 100
