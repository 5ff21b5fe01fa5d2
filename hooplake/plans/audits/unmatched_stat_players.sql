-- The players whose stats a load drops because they are not listed that day.
WITH listed AS (
    SELECT DISTINCT record.id AS player_id, snapshot_date FROM player_records
), unmatched AS (
    SELECT snapshot_date, player_id, count(*) AS n_records, count(DISTINCT game_id) AS n_games
    FROM (SELECT snapshot_date, record.player.id AS player_id, record.game.id AS game_id FROM stat_records)
    ANTI JOIN listed USING (player_id, snapshot_date)
    GROUP BY ALL
)
SELECT *,
       (SELECT min(snapshot_date) FROM listed
        WHERE listed.player_id = unmatched.player_id AND listed.snapshot_date > unmatched.snapshot_date) AS next_listed
FROM unmatched
