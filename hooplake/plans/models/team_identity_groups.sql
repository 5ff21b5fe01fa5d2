-- The team ids and names that renames and shared names tie together.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT team_id, team_full_name FROM stat_history WHERE team_id IS NOT NULL AND team_full_name IS NOT NULL
), reachable AS (
    SELECT team_id, team_id AS other_id FROM pairs
    UNION
    SELECT reachable.team_id, namesake.team_id
    FROM reachable
    JOIN pairs own ON own.team_id = reachable.other_id
    JOIN pairs namesake USING (team_full_name)
)
SELECT team_id, team_full_name, group_id,
       count(DISTINCT team_id) OVER (PARTITION BY group_id) AS n_ids,
       count(DISTINCT team_full_name) OVER (PARTITION BY group_id) AS n_names
FROM pairs JOIN (SELECT team_id, min(other_id) AS group_id FROM reachable GROUP BY team_id) USING (team_id)
