-- Logs per whole-minute fight length; 30 minutes and longer share the top bucket.
SELECT CAST(least(floor(durationMS / 60000), 30) AS INTEGER) AS minute_bucket, count(*) AS logs
FROM combat_logs
WHERE durationMS IS NOT NULL
GROUP BY 1
