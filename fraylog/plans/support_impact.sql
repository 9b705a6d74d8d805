-- Encounters and mean deaths by number of support players per encounter.
SELECT support_players, count(*) AS encounters, round(avg(mean_deaths), 2) AS avg_deaths
FROM (
    SELECT encounter_id,
        count(DISTINCT CASE WHEN contains(primary_role, 'Support') THEN player_name END) AS support_players,
        avg(deaths) AS mean_deaths
    FROM player_encounters GROUP BY encounter_id
) t
GROUP BY support_players
