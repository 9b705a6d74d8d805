-- Per run folder: the newest .json file by creation time, ignoring the parser's own files.
SELECT run_id, arg_max(file_path, (created_at, file_path)) AS file_path, max(created_at) AS created_at
FROM output_files
WHERE file_path LIKE '%.json' AND file_path NOT LIKE '%.deps.json' AND file_path NOT LIKE '%.runtimeconfig.json'
GROUP BY run_id
