-- Per upload: 'failed' unless the parser exited with 0; else the reported JSON file when the
-- run folder holds it, else the newest JSON of the run folder, else 'no_output'.
SELECT u.upload_id, u.run_id,
    CASE WHEN coalesce(u.exit_code = 0, false) = false THEN 'failed'
         WHEN r.generated_json IS NOT NULL OR n.file_path IS NOT NULL THEN 'ok'
         ELSE 'no_output' END AS status,
    CASE WHEN coalesce(u.exit_code = 0, false) = false THEN NULL
         WHEN r.generated_json IS NOT NULL THEN 'report'
         WHEN n.file_path IS NOT NULL THEN 'listing' END AS source,
    CASE WHEN coalesce(u.exit_code = 0, false) THEN coalesce(r.generated_json, n.file_path) END AS json_path
FROM uploads u
LEFT JOIN (
    SELECT g.run_id, g.generated_json FROM reported_files g
    WHERE EXISTS (SELECT 1 FROM output_files o WHERE o.run_id = g.run_id AND o.file_path = g.generated_json)
) r ON r.run_id = u.run_id
LEFT JOIN newest_json_files n ON n.run_id = u.run_id
