-- What each consumed stat file adds to the raw table.
-- uses: landing_json_scan
SELECT file_path, count(*) AS n_records, count(DISTINCT id) AS n_ids, sum(pts)::BIGINT AS total_pts
FROM landing_json_scan
GROUP BY file_path
