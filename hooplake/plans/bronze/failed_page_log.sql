-- Every request that gave no usable records, why, and whether a rerun made up for it.
-- uses: checked_pages
SELECT request_id, feed, endpoint, season, run_date, run_no, page, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status >= 400 THEN 'http_error'
            ELSE 'bad_body' END AS reason,
       EXISTS (
           SELECT 1 FROM checked_pages later
           WHERE later.good AND later.run_no > failed.run_no
             AND later.feed = failed.feed AND later.endpoint = failed.endpoint
             AND later.season IS NOT DISTINCT FROM failed.season
             AND later.run_date = failed.run_date AND later.page = failed.page
       ) AS recovered
FROM checked_pages failed
WHERE NOT good
