-- Per recording commander: logs, distinct encounters, active dates, average squad size, win rate.
SELECT recordedBy AS recorded_by, count(*) AS logs, count(DISTINCT eiLogID) AS distinct_encounters,
    min(encounter_date) AS first_date, max(encounter_date) AS last_date,
    CASE WHEN count(players) <> 0 THEN CAST(sign(CAST(sum(len(players)) AS HUGEINT) * 100) * sign(CAST(count(players) AS HUGEINT)) * ((2 * abs(CAST(sum(len(players)) AS HUGEINT) * 100) + abs(CAST(count(players) AS HUGEINT))) // (2 * abs(CAST(count(players) AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_players,
    CASE WHEN count(success) <> 0 THEN CAST(sign(CAST(count(*) FILTER (WHERE success) AS HUGEINT) * 10000) * sign(CAST(count(success) AS HUGEINT)) * ((2 * abs(CAST(count(*) FILTER (WHERE success) AS HUGEINT) * 10000) + abs(CAST(count(success) AS HUGEINT))) // (2 * abs(CAST(count(success) AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS win_rate
FROM parsed_logs
GROUP BY recordedBy
