-- Per run: first .json entry of the last usable 'Processed - ' report line.
SELECT run_id, arg_max(f, line_no) AS generated_json, max(line_no) AS line_no
FROM (
    SELECT run_id, line_no,
        list_filter(CAST(try_cast(json_extract(TRY_CAST(substr(line, 13) AS JSON), '$.generatedFiles') AS VARCHAR[]) AS VARCHAR[]),
                    lambda x: x LIKE '%.json')[1] AS f
    FROM run_reports
    WHERE starts_with(line, 'Processed - ') AND json_valid(substr(line, 13)) AND json_type(TRY_CAST(substr(line, 13) AS JSON)) = 'OBJECT'
) t
WHERE f IS NOT NULL
GROUP BY run_id
