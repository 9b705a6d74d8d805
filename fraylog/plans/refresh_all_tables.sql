-- Row counts of the six tables of the batch flow (summary as of 2024-05-30).
SELECT 'player_encounters' AS table_name, count(*) AS row_count FROM player_encounters
UNION ALL SELECT 'player_stats_daily', count(*) FROM player_stats_daily
UNION ALL SELECT 'player_stats_summary', count(*) FROM player_stats_summary
UNION ALL SELECT 'profession_performance', count(*) FROM (SELECT DISTINCT encounter_date, profession FROM player_encounters) k
UNION ALL SELECT 'squad_composition', count(*) FROM (SELECT DISTINCT encounter_date, squad_group FROM player_encounters) k
UNION ALL SELECT 'encounter_summary', count(*) FROM (SELECT DISTINCT encounter_id, encounter_date, encounter_time, encounter_duration_minutes FROM player_encounters) k
