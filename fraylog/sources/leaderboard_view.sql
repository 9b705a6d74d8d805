-- Leaderboard rows from the recent-window summary (as of 2024-05-30): placeholders and whole-number DPS.
SELECT CASE WHEN player_name IS NULL OR player_name = '' THEN 'N/A' ELSE player_name END AS player,
    CASE WHEN profession IS NULL OR profession = '' THEN 'N/A' ELSE profession END AS profession,
    CAST(CASE WHEN avg_dps IS NULL OR isnan(avg_dps) OR avg_dps = 0 THEN 0 ELSE floor(avg_dps + 0.5) END AS BIGINT) AS avg_dps
FROM player_stats_summary
