-- The history rows of each origin, with how often each id occurs in its load and whether the load passes.
-- uses: typed_stats, listed_teams
WITH paired AS (
    SELECT DISTINCT typed_stats.*, team_full_name_current, concat_ws('|', player_id, game_id) AS source_key
    FROM typed_stats JOIN listed_teams USING (origin, snapshot_date, player_id)
), hashed AS (
    SELECT * EXCLUDE (snapshot_date),
           snapshot_date::TIMESTAMP AS ingestion_date,
           sha256(concat_ws('|', *COLUMNS(* EXCLUDE (origin, snapshot_date)))) AS hashed,
           count(*) OVER (PARTITION BY origin, snapshot_date, id) AS id_uses
    FROM paired
)
SELECT *, max(id_uses) OVER (PARTITION BY origin, ingestion_date) = 1 AS accepted
FROM hashed
