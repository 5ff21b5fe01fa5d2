-- The finished games whose lines do not add up to the score, a sign of lost or stale lines.
-- uses: decided_sides, latest_stat_lines
SELECT game_id, side, team_id, decided_sides.game_season, score AS reported_score,
       count(player_id) AS n_lines,
       coalesce(sum(pts), 0)::BIGINT AS line_points,
       score - line_points AS gap
FROM decided_sides LEFT JOIN latest_stat_lines USING (game_id, team_id)
GROUP BY game_id, side, team_id, decided_sides.game_season, score
HAVING gap != 0
