-- The stat ids that differ between consecutive snapshots of a season.
WITH held AS (
    SELECT record.game.season AS game_season, snapshot_date, record.id AS id,
           list_sort(list(DISTINCT to_json(record)::VARCHAR)) AS records
    FROM stat_records
    WHERE record.id IS NOT NULL AND record.game.season IS NOT NULL
    GROUP BY ALL
), steps AS (
    SELECT *, lag(snapshot_date) OVER (PARTITION BY game_season ORDER BY snapshot_date) AS previous_date
    FROM (SELECT DISTINCT game_season, snapshot_date FROM held)
    QUALIFY previous_date IS NOT NULL
), newer AS (
    SELECT * FROM steps JOIN held USING (game_season, snapshot_date)
), older AS (
    SELECT steps.*, id, records
    FROM steps JOIN held ON held.game_season = steps.game_season AND held.snapshot_date = steps.previous_date
)
SELECT game_season, snapshot_date, previous_date, id,
       CASE WHEN older.records IS NULL THEN 'added'
            WHEN newer.records IS NULL THEN 'removed'
            ELSE 'changed' END AS change
FROM newer FULL JOIN older USING (game_season, snapshot_date, previous_date, id)
WHERE older.records IS DISTINCT FROM newer.records
