-- The records of each stats download's last run.
-- uses: checked_pages
SELECT feed, season, run_date AS snapshot_date, unnest(records) AS record
FROM (
    SELECT * FROM checked_pages
    WHERE endpoint = 'stats'
    QUALIFY run_no = max(run_no) OVER (PARTITION BY feed, season, run_date)
)
