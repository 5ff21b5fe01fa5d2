-- Whether all announced pages of each download arrived.
-- uses: checked_pages
WITH downloads AS (
    SELECT feed, endpoint, season, run_date,
           max(CASE WHEN good THEN
               CASE WHEN json_type(body, '$.meta.total_pages') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(body ->> '$.meta.total_pages' AS BIGINT) END
           END) AS total_pages,
           list(CASE page WHEN 0 THEN 1 ELSE page END) FILTER (good) AS good_pages,
           coalesce(flatten(list(records) FILTER (good)), []) AS records
    FROM (
        SELECT * FROM checked_pages
        QUALIFY run_no = max(run_no) OVER (PARTITION BY feed, endpoint, season, run_date)
    )
    GROUP BY ALL
)
SELECT feed, endpoint, season, run_date, total_pages,
       len([page FOR page IN generate_series(1, total_pages) IF NOT list_contains(good_pages, page)]) AS missing_pages,
       len(records) AS n_records,
       len(list_distinct([record ->> '$.id' FOR record IN records])) AS n_ids,
       coalesce(missing_pages = 0, false) AS is_complete
FROM downloads
