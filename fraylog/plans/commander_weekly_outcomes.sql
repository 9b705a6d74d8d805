-- Per recording commander and Monday-started week: logs once per log id (earliest file kept),
-- wins and win rate, and the pooled squad make-up of their kept player rows.
WITH kept AS (
    SELECT * FROM (
        SELECT source_file, recordedBy, success, encounter_date,
            row_number() OVER (PARTITION BY eiLogID ORDER BY file_modified, source_file) AS r
        FROM parsed_logs WHERE eiLogID IS NOT NULL) t
    WHERE r = 1 AND encounter_date IS NOT NULL
),
per_file AS (
    SELECT source_file, count(*) AS squad,
        count(*) FILTER (WHERE primary_role LIKE '%Support%') AS supports,
        sum(CAST(round(stability_uptime * 100) AS BIGINT)) AS stability_centi,
        count(stability_uptime) AS stability_rows
    FROM player_encounters GROUP BY source_file
),
totals AS (
    SELECT k.recordedBy AS recorded_by, CAST(date_trunc('week', k.encounter_date) AS DATE) AS week,
        count(*) AS logs, count(*) FILTER (WHERE k.success) AS wins, count(k.success) AS known,
        CAST(sum(coalesce(f.squad, 0)) AS HUGEINT) AS player_rows,
        CAST(sum(coalesce(f.supports, 0)) AS HUGEINT) AS supports,
        CAST(sum(f.stability_centi) AS HUGEINT) AS stability_centi,
        CAST(sum(f.stability_rows) AS HUGEINT) AS stability_rows
    FROM kept k LEFT JOIN per_file f ON f.source_file = k.source_file
    GROUP BY 1, 2
)
SELECT recorded_by, week, logs, wins,
    CASE WHEN known <> 0 THEN CAST((2 * CAST(wins AS HUGEINT) * 10000 + known) // (2 * known) AS DOUBLE) / 10000.0 END AS win_rate,
    CASE WHEN logs <> 0 THEN CAST((2 * player_rows * 100 + logs) // (2 * logs) AS DOUBLE) / 100.0 END AS avg_squad_size,
    CASE WHEN player_rows <> 0 THEN CAST((2 * supports * 10000 + player_rows) // (2 * player_rows) AS DOUBLE) / 10000.0 END AS support_share,
    CASE WHEN stability_rows <> 0
         THEN CAST(sign(stability_centi) * ((2 * abs(stability_centi) * 10 + stability_rows * 100) // (2 * stability_rows * 100)) AS DOUBLE) / 10.0
    END AS avg_stability_uptime
FROM totals
