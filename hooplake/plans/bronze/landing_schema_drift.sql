-- The fields and JSON types that the pending stat files really hold.
-- uses: landed_file_records
WITH RECURSIVE nodes AS (
    SELECT file_path, modified_at, NULL::VARCHAR AS field_path, record AS value
    FROM landed_file_records
    WHERE dataset = 'stats'
    UNION ALL
    SELECT file_path, modified_at, concat_ws('.', field_path, key),
           json_extract(value, '/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM nodes WHERE json_type(value) = 'OBJECT')
)
SELECT field_path,
       CASE coalesce(json_type(value), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
           WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number'
       END AS json_type,
       count(*) AS n_values,
       count(DISTINCT file_path) AS n_files,
       min(modified_at) AS first_seen,
       regexp_full_match(
           field_path,
           'id|min|ast|blk|dreb|oreb|reb|stl|pf|pts|turnover|(fg|fg3|ft)(a|m|_pct)'
           || '|game(\.(id|date|season|period|postseason|status|time|(home|visitor)_team_(id|score)))?'
           || '|player(\.(id|first_name|last_name|position|team_id|height_feet|height_inches|weight_pounds))?'
           || '|team(\.(id|abbreviation|city|conference|division|full_name|name))?'
       ) AS declared
FROM nodes
WHERE json_type(value) IS DISTINCT FROM 'OBJECT'
GROUP BY 1, 2
