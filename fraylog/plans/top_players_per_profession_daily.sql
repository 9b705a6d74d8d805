-- Daily top three players of each class by rounded average DPS, ties sharing a rank.
SELECT * FROM (
    SELECT encounter_date, profession, player_name, avg_dps,
        CAST(rank() OVER (PARTITION BY encounter_date, profession ORDER BY avg_dps DESC) AS INTEGER) AS rank
    FROM player_stats_daily WHERE avg_dps IS NOT NULL
) t WHERE rank <= 3
