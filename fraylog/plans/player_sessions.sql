-- Play sessions per player: a new session starts after a pause of more than 30 minutes.
SELECT player_name, min(encounter_time) AS session_start, max(encounter_time) AS session_end, count(*) AS encounters
FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR encounter_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                  OVER (PARTITION BY player_name ORDER BY encounter_time ROWS UNBOUNDED PRECEDING) AS session_no
    FROM (
        SELECT player_name, encounter_time,
            lag(encounter_time) OVER (PARTITION BY player_name ORDER BY encounter_time) AS prev
        FROM player_encounters WHERE encounter_time IS NOT NULL
    ) a
) b
GROUP BY player_name, session_no
