-- The ranges of pages that each incomplete download lacks.
-- uses: checked_pages, download_completeness
WITH missing AS (
    SELECT feed, endpoint, season, run_date, unnest(generate_series(1, total_pages)) AS page
    FROM download_completeness
    EXCEPT
    SELECT feed, endpoint, season, run_date, CASE page WHEN 0 THEN 1 ELSE page END
    FROM checked_pages
    QUALIFY good AND run_no = max(run_no) OVER (PARTITION BY feed, endpoint, season, run_date)
)
SELECT feed, endpoint, season, run_date, min(page) AS first_page, max(page) AS last_page
FROM (
    SELECT *, page - row_number() OVER (PARTITION BY feed, endpoint, season, run_date ORDER BY page) AS gap FROM missing
)
GROUP BY feed, endpoint, season, run_date, gap
