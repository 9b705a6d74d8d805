-- Player rows per date inside the window starting 30 days before 2024-05-30.
SELECT encounter_date, count(*) AS player_rows
FROM player_encounters
WHERE encounter_date >= DATE '2024-05-30' - INTERVAL 30 DAY
GROUP BY encounter_date
