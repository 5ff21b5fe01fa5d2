-- The table that one catch-up load over all pending days stores: one row per stat id.
-- uses: typed_stats, listed_teams
WITH stats AS (
    SELECT * EXCLUDE (origin) FROM typed_stats
    WHERE origin = 'snapshots' AND id IS NOT NULL
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY id)
), teams AS (
    SELECT player_id, team_full_name_current FROM listed_teams
    WHERE origin = 'snapshots'
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY player_id)
), paired AS (
    SELECT stats.*, team_full_name_current, concat_ws('|', player_id, game_id) AS source_key
    FROM stats JOIN teams USING (player_id)
)
SELECT id, snapshot_date, source_key, team_full_name_current, hashed
FROM (SELECT *, sha256(concat_ws('|', *COLUMNS(* EXCLUDE (snapshot_date)))) AS hashed FROM paired)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY hashed, source_key) = 1
