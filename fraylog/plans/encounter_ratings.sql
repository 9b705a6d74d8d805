-- Difficulty and coordination rating of each encounter id from rounded means.
SELECT *,
    CASE WHEN avg_deaths < 0.5 AND avg_dps > 12000 THEN 'Easy'
         WHEN avg_deaths < 1.0 AND avg_dps > 10000 THEN 'Medium'
         WHEN avg_deaths < 2.0 THEN 'Hard'
         ELSE 'Very Hard' END AS encounter_difficulty,
    CASE WHEN avg_stability_uptime > 60 AND avg_quickness_uptime > 80 THEN 'Excellent'
         WHEN avg_stability_uptime > 40 AND avg_quickness_uptime > 60 THEN 'Good'
         ELSE 'Needs Work' END AS group_coordination
FROM (
SELECT encounter_id,
    CAST(sign(sum(CAST(round(dps * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(dps * 1) AS HUGEINT))) * 1 + count(dps) * 1) // NULLIF(2 * count(dps) * 1, 0)) AS DOUBLE) AS avg_dps,
    CAST(sign(sum(CAST(round(deaths * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(deaths * 1) AS HUGEINT))) * 100 + count(deaths) * 1) // NULLIF(2 * count(deaths) * 1, 0)) AS DOUBLE) / 100.0 AS avg_deaths,
    CAST(sign(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * 10 + count(stability_uptime) * 100) // NULLIF(2 * count(stability_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_stability_uptime,
    CAST(sign(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * 10 + count(quickness_uptime) * 100) // NULLIF(2 * count(quickness_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_quickness_uptime
FROM player_encounters
GROUP BY encounter_id
) per_encounter
