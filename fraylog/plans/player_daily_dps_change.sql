-- Change of daily average DPS from the previous active day, per player and class.
SELECT player_name, profession, encounter_date, avg_dps,
    lag(encounter_date) OVER w AS prev_encounter_date,
    avg_dps - lag(avg_dps) OVER w AS dps_change
FROM player_stats_daily
WHERE encounter_date IS NOT NULL
WINDOW w AS (PARTITION BY player_name, profession ORDER BY encounter_date)
