-- Requests, failures and breaches of the rate limit per minute, from the streamed request log.
-- uses: checked_pages
SELECT date_trunc('minute', requested_at) AS minute_start,
       count(*) AS n_requests,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (NOT good) AS n_failed,
       count(*) > 60 AS over_limit
FROM checked_pages
GROUP BY minute_start
