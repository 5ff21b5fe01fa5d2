-- How much of each team's court time goes to below-median players.
-- uses: judged_players
SELECT game_season, team_full_name_current, count(*) AS n_qualified,
       count(*) FILTER (per < median_per) AS n_below,
       coalesce(sum(mpg * gp) FILTER (per < median_per), 0) / sum(mpg * gp) AS below_share
FROM judged_players
GROUP BY ALL
