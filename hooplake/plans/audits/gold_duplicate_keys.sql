-- The player-season keys that an upsert would hold back, and what splits them.
-- uses: gold_player_stats
SELECT source_key, count(*) AS n_rows, count(DISTINCT [team_full_name_current]) AS n_teams,
       count(DISTINCT player) AS n_names, sum(gp)::BIGINT AS gp
FROM gold_player_stats
GROUP BY source_key
HAVING count(*) > 1
