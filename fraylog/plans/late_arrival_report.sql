-- Per fight date: logs, logs arriving more than a day after the fight ended, and the worst delay in hours.
SELECT encounter_date, count(*) AS logs,
    count(*) FILTER (WHERE delay_us > 86400000000) AS late_logs,
    CASE WHEN 3600000000 <> 0 THEN CAST(sign(CAST(max(delay_us) AS HUGEINT) * 100) * sign(CAST(3600000000 AS HUGEINT)) * ((2 * abs(CAST(max(delay_us) AS HUGEINT) * 100) + abs(CAST(3600000000 AS HUGEINT))) // (2 * abs(CAST(3600000000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS max_delay_hours
FROM (
    SELECT encounter_date,
        epoch_us(file_modified) - (epoch_us(encounter_time) + durationMS * 1000) AS delay_us
    FROM parsed_logs
    WHERE encounter_date IS NOT NULL AND encounter_time IS NOT NULL AND durationMS IS NOT NULL
) t
GROUP BY encounter_date
