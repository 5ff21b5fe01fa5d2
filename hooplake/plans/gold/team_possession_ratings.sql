-- Each team's pace, and its points scored and allowed per 100 possessions.
-- uses: decided_sides, latest_stat_lines
WITH sides AS (
    SELECT decided_sides.game_season, game_id, team_id, sum(pts) AS points,
           sum(fga) + 0.44::DOUBLE * sum(fta) - sum(oreb) + sum(turnover) AS possessions
    FROM decided_sides JOIN latest_stat_lines USING (game_id, team_id)
    GROUP BY ALL
    HAVING points IS NOT NULL AND possessions > 0
)
SELECT own.game_season, own.team_id, count(*) AS games, avg((own.possessions + other.possessions) / 2) AS pace,
       100 * sum(own.points) / (games * pace) AS off_rating, 100 * sum(other.points) / (games * pace) AS def_rating
FROM sides own JOIN sides other ON own.game_id = other.game_id AND own.team_id != other.team_id
GROUP BY own.game_season, own.team_id
