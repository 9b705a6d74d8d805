-- Performance and survivability tiers of each player-day from rounded means.
SELECT encounter_date, player_name, profession, avg_dps, avg_deaths_per_encounter,
    CASE WHEN avg_dps >= 15000 AND avg_deaths_per_encounter < 0.5 THEN 'Elite'
         WHEN avg_dps >= 12000 AND avg_deaths_per_encounter < 1.0 THEN 'Advanced'
         WHEN avg_dps >= 8000 AND avg_deaths_per_encounter < 1.5 THEN 'Intermediate'
         ELSE 'Beginner' END AS performance_tier,
    CASE WHEN avg_deaths_per_encounter < 0.5 THEN 'Excellent'
         WHEN avg_deaths_per_encounter < 1.0 THEN 'Good'
         WHEN avg_deaths_per_encounter < 1.5 THEN 'Fair'
         ELSE 'Needs Improvement' END AS survivability_tier
FROM (
SELECT encounter_date, player_name, profession,
    CAST(sign(sum(CAST(round(dps * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(dps * 1) AS HUGEINT))) * 1 + count(dps) * 1) // NULLIF(2 * count(dps) * 1, 0)) AS DOUBLE) AS avg_dps,
    CAST(sign(sum(CAST(round(deaths * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(deaths * 1) AS HUGEINT))) * 100 + count(deaths) * 1) // NULLIF(2 * count(deaths) * 1, 0)) AS DOUBLE) / 100.0 AS avg_deaths_per_encounter
FROM player_encounters
GROUP BY encounter_date, player_name, profession
) daily
