-- Per encounter and sub-squad: members and mean uptime of each tracked boon.
SELECT encounter_id, squad_group, count(*) AS members,
    CAST(sign(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * 10 + count(stability_uptime) * 100) // NULLIF(2 * count(stability_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_stability_uptime,
    CAST(sign(sum(CAST(round(resistance_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(resistance_uptime * 100) AS HUGEINT))) * 10 + count(resistance_uptime) * 100) // NULLIF(2 * count(resistance_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_resistance_uptime,
    CAST(sign(sum(CAST(round(aegis_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(aegis_uptime * 100) AS HUGEINT))) * 10 + count(aegis_uptime) * 100) // NULLIF(2 * count(aegis_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_aegis_uptime,
    CAST(sign(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * 10 + count(quickness_uptime) * 100) // NULLIF(2 * count(quickness_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_quickness_uptime,
    CAST(sign(sum(CAST(round(might_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(might_uptime * 100) AS HUGEINT))) * 10 + count(might_uptime) * 100) // NULLIF(2 * count(might_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_might_uptime
FROM player_encounters
GROUP BY encounter_id, squad_group
