-- First file of every log id: earliest modification time, ties to the smallest path.
SELECT eiLogID, arg_min(source_file, (file_modified, source_file)) AS source_file, min(file_modified) AS file_modified
FROM combat_logs
WHERE eiLogID IS NOT NULL
GROUP BY eiLogID
