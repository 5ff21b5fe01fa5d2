-- The elements of the pending files that are one JSON array of objects, with the dataset they feed.
-- uses: landing_file_routing
SELECT file_path, dataset, modified_at, unnest(json_extract(content, '$[*]')) AS record
FROM landing_files JOIN landing_file_routing USING (file_path)
WHERE dataset != 'ignored'
  AND CASE WHEN json_valid(content) THEN
      json_type(content) = 'ARRAY' AND [kind FOR kind IN json_type(content, '$[*]') IF kind != 'OBJECT'] = []
  END
