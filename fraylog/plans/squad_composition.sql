-- Daily per-sub-squad composition, damage, deaths and boon uptime.
SELECT encounter_date, squad_group, squad_size, total_encounters, support_count, dps_count, cleanser_count,
    avg_dps, total_squad_damage, avg_deaths, avg_stability_uptime, avg_quickness_uptime,
    avg_cleanses_per_minute, support_ratio, CASE WHEN support_ratio >= 0.3 AND support_ratio <= 0.5 THEN 'Balanced'
         WHEN support_ratio < 0.3 THEN 'DPS Heavy'
         ELSE 'Support Heavy' END AS squad_balance
FROM (
SELECT *, CASE WHEN squad_size <> 0 THEN CAST(sign(CAST(support_count AS HUGEINT) * 100) * sign(CAST(squad_size AS HUGEINT)) * ((2 * abs(CAST(support_count AS HUGEINT) * 100) + abs(CAST(squad_size AS HUGEINT))) // (2 * abs(CAST(squad_size AS HUGEINT)))) AS DOUBLE) / 100.0 END AS support_ratio
FROM (
SELECT encounter_date, squad_group,
    count(DISTINCT player_name) AS squad_size,
    count(DISTINCT CASE WHEN contains(primary_role, 'Support') THEN player_name END) AS support_count,
    count(DISTINCT CASE WHEN primary_role = 'DPS' THEN player_name END) AS dps_count,
    count(DISTINCT CASE WHEN contains(primary_role, 'Cleanser') THEN player_name END) AS cleanser_count,
    count(DISTINCT encounter_id) AS total_encounters,
    CAST(sign(sum(CAST(round(dps * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(dps * 1) AS HUGEINT))) * 1 + count(dps) * 1) // NULLIF(2 * count(dps) * 1, 0)) AS DOUBLE) AS avg_dps,
    sum(damage_dealt) AS total_squad_damage,
    CAST(sign(sum(CAST(round(deaths * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(deaths * 1) AS HUGEINT))) * 100 + count(deaths) * 1) // NULLIF(2 * count(deaths) * 1, 0)) AS DOUBLE) / 100.0 AS avg_deaths,
    CAST(sign(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * 10 + count(stability_uptime) * 100) // NULLIF(2 * count(stability_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_stability_uptime,
    CAST(sign(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * 10 + count(quickness_uptime) * 100) // NULLIF(2 * count(quickness_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_quickness_uptime,
    CAST(sign(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * 10 + count(cleanses_per_minute) * 100) // NULLIF(2 * count(cleanses_per_minute) * 100, 0)) AS DOUBLE) / 10.0 AS avg_cleanses_per_minute
FROM player_encounters
GROUP BY encounter_date, squad_group
) counts
) ratios
