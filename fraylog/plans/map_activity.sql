-- Per battle map: logs, player entries, average fight length in minutes, win rate.
SELECT fightName AS fight_name, count(*) AS logs, CAST(sum(COALESCE(len(players), 0)) AS BIGINT) AS player_entries,
    CASE WHEN (count(*) FILTER (WHERE durationMS > 0)) * 60000 <> 0 THEN CAST(sign(CAST(sum(durationMS) FILTER (WHERE durationMS > 0) AS HUGEINT) * 100) * sign(CAST((count(*) FILTER (WHERE durationMS > 0)) * 60000 AS HUGEINT)) * ((2 * abs(CAST(sum(durationMS) FILTER (WHERE durationMS > 0) AS HUGEINT) * 100) + abs(CAST((count(*) FILTER (WHERE durationMS > 0)) * 60000 AS HUGEINT))) // (2 * abs(CAST((count(*) FILTER (WHERE durationMS > 0)) * 60000 AS HUGEINT)))) AS DOUBLE) / 100.0 END AS avg_duration_minutes,
    CASE WHEN count(success) <> 0 THEN CAST(sign(CAST(count(*) FILTER (WHERE success) AS HUGEINT) * 10000) * sign(CAST(count(success) AS HUGEINT)) * ((2 * abs(CAST(count(*) FILTER (WHERE success) AS HUGEINT) * 10000) + abs(CAST(count(success) AS HUGEINT))) // (2 * abs(CAST(count(success) AS HUGEINT)))) AS DOUBLE) / 10000.0 END AS win_rate
FROM combat_logs
GROUP BY fightName
