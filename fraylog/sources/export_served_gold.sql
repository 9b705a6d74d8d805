-- Elements of each served document: the row counts of the summary, class and encounter tables.
SELECT 'summary' AS served_name, count(*) AS row_count FROM player_stats_summary
UNION ALL SELECT 'professions', count(*) FROM (SELECT DISTINCT encounter_date, profession FROM player_encounters) k
UNION ALL SELECT 'encounters', count(*) FROM (SELECT DISTINCT encounter_id, encounter_date, encounter_time, encounter_duration_minutes FROM player_encounters) k
