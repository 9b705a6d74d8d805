-- Daily distinct players, accounts and encounters, and player rows.
SELECT encounter_date, count(DISTINCT player_name) AS active_players, count(DISTINCT player_account) AS active_accounts,
    count(DISTINCT encounter_id) AS encounters, count(*) AS player_rows
FROM player_encounters
WHERE encounter_date IS NOT NULL
GROUP BY encounter_date
