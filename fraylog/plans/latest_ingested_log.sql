-- The most recently arrived log file, ignoring the parser's own JSON files.
SELECT source_file, file_modified, eiLogID
FROM combat_logs
WHERE source_file LIKE '%.json' AND source_file NOT LIKE '%.deps.json' AND source_file NOT LIKE '%.runtimeconfig.json'
ORDER BY file_modified DESC, source_file DESC
LIMIT 1
