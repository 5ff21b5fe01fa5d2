-- Each player's spells with a team, from the daily player lists.
WITH days AS (
    SELECT record.id AS player_id, snapshot_date, min(record.team.id) AS team_id
    FROM player_records
    WHERE record.id IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY player_id ORDER BY snapshot_date)
           - row_number() OVER (PARTITION BY player_id, team_id ORDER BY snapshot_date) AS run
    FROM days
)
SELECT player_id,
       row_number() OVER (PARTITION BY player_id ORDER BY min(snapshot_date))::INT AS spell_no,
       team_id,
       min(snapshot_date) AS first_seen,
       max(snapshot_date) AS last_seen,
       spell_no = count(*) OVER (PARTITION BY player_id) AS is_latest
FROM runs
GROUP BY player_id, team_id, run
