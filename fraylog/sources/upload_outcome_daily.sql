-- Per UTC upload date: uploads by resolved status and bytes received.
SELECT CAST(u.uploaded_at AS DATE) AS upload_date, count(*) AS uploads,
    count(*) FILTER (WHERE o.status = 'ok') AS ok,
    count(*) FILTER (WHERE o.status = 'failed') AS failed,
    count(*) FILTER (WHERE o.status = 'no_output') AS no_output,
    sum(u.size_bytes) AS total_bytes
FROM uploads u JOIN upload_outputs o ON o.upload_id = u.upload_id
GROUP BY 1
