-- Raw logs with the written start date and start instant parsed from timeStartStd
-- (accepted: 'yyyy-MM-dd HH:mm:ss +HH:mm', the same with '+HH', and 'yyyy-MM-ddTHH:mm:ss+HH:mm').
SELECT *,
    CASE WHEN encounter_time IS NOT NULL THEN CAST(substr(timeStartStd, 1, 10) AS DATE) END AS encounter_date
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(timeStartStd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{2}(:\d{2})?')
               OR regexp_full_match(timeStartStd, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
             THEN try_strptime(substr(timeStartStd, 1, 10) || ' ' || substr(timeStartStd, 12, 8), '%Y-%m-%d %H:%M:%S')
                  - (CASE WHEN regexp_extract(timeStartStd, '([+-])(\d{2})(:(\d{2}))?$', 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(regexp_extract(timeStartStd, '([+-])(\d{2})(:(\d{2}))?$', 2) AS INTEGER) * 60
                       + COALESCE(TRY_CAST(NULLIF(regexp_extract(timeStartStd, '([+-])(\d{2})(:(\d{2}))?$', 4), '') AS INTEGER), 0))
                    * INTERVAL 1 MINUTE
        END AS encounter_time
    FROM combat_logs
) t
