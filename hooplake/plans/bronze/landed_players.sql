-- The records of each players download's last run.
-- uses: checked_pages
SELECT feed, run_date AS snapshot_date, unnest(records) AS record
FROM (
    SELECT * FROM checked_pages
    WHERE endpoint = 'players'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY feed, run_date)
)
