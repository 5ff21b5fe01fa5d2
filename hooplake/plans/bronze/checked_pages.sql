-- Every request, with whether it gave a usable page and, if so, the page's records.
SELECT *, records IS NOT NULL AS good
FROM (
    SELECT *,
           CASE WHEN http_status < 400 AND json_valid(body) THEN
               CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END
           END AS records
    FROM api_pages
)
