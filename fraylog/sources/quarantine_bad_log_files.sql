-- Landed files that do not hold exactly one JSON object, judged after one leading byte-order mark
-- and surrounding white space are removed.
SELECT source_file, reason FROM (
    SELECT file_path AS source_file,
        CASE WHEN length(t) = 0 THEN 'empty'
             WHEN NOT json_valid(t) THEN 'unparseable'
             WHEN json_type(CAST(t AS JSON)) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM (
        SELECT file_path,
            trim(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                 ' ' || chr(9) || chr(13) || chr(10)) AS t
        FROM log_documents
    ) cleaned
) judged
WHERE reason IS NOT NULL
