-- The dataset that each landed file feeds, going by its name.
SELECT file_path, coalesce(dataset, 'ignored') AS dataset, modified_at::DATE AS landed_on, strlen(content) AS n_bytes
FROM landing_files
LEFT JOIN (VALUES ('stats', 'season'), ('players', 'player')) AS routes(dataset, piece)
    ON NOT contains(file_path, '/') AND contains(file_path, '.json') AND contains(file_path, piece)
