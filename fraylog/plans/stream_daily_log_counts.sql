-- Per fight date: logs, distinct log ids and logs arriving more than a day after the fight ended.
SELECT encounter_date, count(*) AS logs, count(DISTINCT eiLogID) AS distinct_encounters,
    count(*) FILTER (WHERE epoch_us(file_modified) - (epoch_us(encounter_time) + durationMS * 1000) > 86400000000) AS late_logs
FROM parsed_logs
GROUP BY encounter_date
