-- Per player, mean of non-NULL DPS over each row and the four before it, rounded half-up to 1 place.
SELECT player_name, encounter_id, encounter_time, dps,
    CASE WHEN c > 0 THEN CAST(sign(s) * ((2 * abs(s) * 10 + c) // (2 * c)) AS DOUBLE) / 10.0 END AS dps_moving_avg
FROM (
    SELECT player_name, encounter_id, encounter_time, dps,
        CAST(sum(dps) OVER w AS HUGEINT) AS s, count(dps) OVER w AS c
    FROM player_encounters
    WHERE encounter_time IS NOT NULL
    WINDOW w AS (PARTITION BY player_name ORDER BY encounter_time, encounter_id, dps NULLS FIRST
                 ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
) t
