-- Log ids carried by two or more raw rows, with first/last arrival and the first file.
SELECT eiLogID, count(*) AS file_count, min(file_modified) AS first_seen, max(file_modified) AS last_seen,
    arg_min(source_file, (file_modified, source_file)) AS first_file
FROM combat_logs
WHERE eiLogID IS NOT NULL
GROUP BY eiLogID
HAVING count(*) >= 2
