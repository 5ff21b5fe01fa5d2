-- How many raw values of each stat field are silently lost to typing.
-- uses: typed_stats
WITH given AS (
    UNPIVOT (
        SELECT snapshot_date, count(COLUMNS(* EXCLUDE (snapshot_date, id, game, player, team)))
        FROM (SELECT snapshot_date, record.* FROM stat_records)
        GROUP BY snapshot_date
    ) ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME field_name VALUE n_given
), kept AS (
    UNPIVOT (
        SELECT snapshot_date, count(COLUMNS(* EXCLUDE (snapshot_date)))
        FROM typed_stats
        WHERE origin = 'snapshots'
        GROUP BY snapshot_date
    ) ON COLUMNS(* EXCLUDE (snapshot_date)) INTO NAME field_name VALUE n_kept
)
SELECT snapshot_date, field_name, n_given, n_given - n_kept AS n_lost, n_lost / nullif(n_given, 0) AS lost_share
FROM given JOIN kept USING (snapshot_date, field_name)
