-- Wins, losses, point difference and place of every team in every season.
-- uses: decided_sides
WITH names AS (
    SELECT team_id, first(team_full_name ORDER BY ingestion_date DESC, team_full_name) AS team_full_name
    FROM stat_history
    WHERE team_full_name IS NOT NULL
    GROUP BY team_id
)
SELECT game_season, team_id, team_full_name,
       count(*) FILTER (margin > 0) AS wins,
       count(*) FILTER (margin < 0) AS losses,
       wins / count(*) AS win_pct,
       sum(margin)::BIGINT AS point_diff,
       rank() OVER (PARTITION BY game_season ORDER BY wins DESC)::INT AS place
FROM decided_sides LEFT JOIN names USING (team_id)
GROUP BY game_season, team_id, team_full_name
