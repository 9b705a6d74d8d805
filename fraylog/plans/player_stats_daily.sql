-- Daily per-player, per-class roll-up over the player-encounter rows.
-- Means are exact half-up roundings of sums of scaled whole numbers.
SELECT *,
    CASE WHEN avg_damage_taken <> 0 THEN CAST(sign(CAST(avg_damage_per_encounter AS HUGEINT) * 100) * sign(CAST(avg_damage_taken AS HUGEINT)) * ((2 * abs(CAST(avg_damage_per_encounter AS HUGEINT) * 100) + abs(CAST(avg_damage_taken AS HUGEINT))) // (2 * abs(CAST(avg_damage_taken AS HUGEINT)))) AS DOUBLE) / 100.0 END AS damage_efficiency,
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
    max(squad_group) AS squad_group,
    max(primary_role) AS primary_role,
    max(build_type) AS build_type,
    count(DISTINCT encounter_id) AS total_encounters,
    CAST(sign(sum(CAST(round(dps * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(dps * 1) AS HUGEINT))) * 1 + count(dps) * 1) // NULLIF(2 * count(dps) * 1, 0)) AS DOUBLE) AS avg_dps,
    sum(damage_dealt) AS total_damage_dealt,
    CAST(sign(sum(CAST(round(damage_dealt * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(damage_dealt * 1) AS HUGEINT))) * 1 + count(damage_dealt) * 1) // NULLIF(2 * count(damage_dealt) * 1, 0)) AS DOUBLE) AS avg_damage_per_encounter,
    CAST(sign(sum(CAST(round(power_damage_pct * 10) AS HUGEINT))) * ((2 * abs(sum(CAST(round(power_damage_pct * 10) AS HUGEINT))) * 10 + count(power_damage_pct) * 10) // NULLIF(2 * count(power_damage_pct) * 10, 0)) AS DOUBLE) / 10.0 AS avg_power_damage_pct,
    CAST(sign(sum(CAST(round(condi_damage_pct * 10) AS HUGEINT))) * ((2 * abs(sum(CAST(round(condi_damage_pct * 10) AS HUGEINT))) * 10 + count(condi_damage_pct) * 10) // NULLIF(2 * count(condi_damage_pct) * 10, 0)) AS DOUBLE) / 10.0 AS avg_condi_damage_pct,
    CAST(sign(sum(CAST(round(cleave_pct * 10) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cleave_pct * 10) AS HUGEINT))) * 10 + count(cleave_pct) * 10) // NULLIF(2 * count(cleave_pct) * 10, 0)) AS DOUBLE) / 10.0 AS avg_cleave_pct,
    CAST(sign(sum(CAST(round(deaths * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(deaths * 1) AS HUGEINT))) * 100 + count(deaths) * 1) // NULLIF(2 * count(deaths) * 1, 0)) AS DOUBLE) / 100.0 AS avg_deaths_per_encounter,
    sum(deaths) AS total_deaths,
    CAST(sign(sum(CAST(round(downs * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(downs * 1) AS HUGEINT))) * 100 + count(downs) * 1) // NULLIF(2 * count(downs) * 1, 0)) AS DOUBLE) / 100.0 AS avg_downs_per_encounter,
    CAST(sign(sum(CAST(round(survival_ratio * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(survival_ratio * 100) AS HUGEINT))) * 100 + count(survival_ratio) * 100) // NULLIF(2 * count(survival_ratio) * 100, 0)) AS DOUBLE) / 100.0 AS avg_survival_ratio,
    CAST(sign(sum(CAST(round(damage_taken * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(damage_taken * 1) AS HUGEINT))) * 1 + count(damage_taken) * 1) // NULLIF(2 * count(damage_taken) * 1, 0)) AS DOUBLE) AS avg_damage_taken,
    sum(damage_taken) AS total_damage_taken,
    CAST(sign(sum(CAST(round(damage_prevented * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(damage_prevented * 1) AS HUGEINT))) * 1 + count(damage_prevented) * 1) // NULLIF(2 * count(damage_prevented) * 1, 0)) AS DOUBLE) AS avg_damage_prevented,
    CAST(sign(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * 10 + count(stability_uptime) * 100) // NULLIF(2 * count(stability_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_stability_uptime,
    CAST(sign(sum(CAST(round(resistance_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(resistance_uptime * 100) AS HUGEINT))) * 10 + count(resistance_uptime) * 100) // NULLIF(2 * count(resistance_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_resistance_uptime,
    CAST(sign(sum(CAST(round(aegis_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(aegis_uptime * 100) AS HUGEINT))) * 10 + count(aegis_uptime) * 100) // NULLIF(2 * count(aegis_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_aegis_uptime,
    CAST(sign(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * 10 + count(quickness_uptime) * 100) // NULLIF(2 * count(quickness_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_quickness_uptime,
    CAST(sign(sum(CAST(round(might_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(might_uptime * 100) AS HUGEINT))) * 10 + count(might_uptime) * 100) // NULLIF(2 * count(might_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_might_uptime,
    CAST(sign(sum(CAST(round(stability_generation * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(stability_generation * 100) AS HUGEINT))) * 10 + count(stability_generation) * 100) // NULLIF(2 * count(stability_generation) * 100, 0)) AS DOUBLE) / 10.0 AS avg_stability_generation,
    CAST(sign(sum(CAST(round(resistance_generation * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(resistance_generation * 100) AS HUGEINT))) * 10 + count(resistance_generation) * 100) // NULLIF(2 * count(resistance_generation) * 100, 0)) AS DOUBLE) / 10.0 AS avg_resistance_generation,
    CAST(sign(sum(CAST(round(quickness_generation * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(quickness_generation * 100) AS HUGEINT))) * 10 + count(quickness_generation) * 100) // NULLIF(2 * count(quickness_generation) * 100, 0)) AS DOUBLE) / 10.0 AS avg_quickness_generation,
    CAST(sign(sum(CAST(round(might_generation * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(might_generation * 100) AS HUGEINT))) * 10 + count(might_generation) * 100) // NULLIF(2 * count(might_generation) * 100, 0)) AS DOUBLE) / 10.0 AS avg_might_generation,
    CAST(sign(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * 10 + count(cleanses_per_minute) * 100) // NULLIF(2 * count(cleanses_per_minute) * 100, 0)) AS DOUBLE) / 10.0 AS avg_cleanses_per_minute,
    sum(conditions_cleansed) AS total_conditions_cleansed,
    CAST(sign(sum(CAST(round(conditions_cleansed * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(conditions_cleansed * 1) AS HUGEINT))) * 10 + count(conditions_cleansed) * 1) // NULLIF(2 * count(conditions_cleansed) * 1, 0)) AS DOUBLE) / 10.0 AS avg_conditions_cleansed,
    CAST(sign(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) * 100 + count(cc_seconds) * 100) // NULLIF(2 * count(cc_seconds) * 100, 0)) AS DOUBLE) / 100.0 AS avg_cc_seconds_per_encounter,
    CAST(sign(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) + 10) // 20) AS DOUBLE) / 10.0 AS total_cc_seconds
FROM player_encounters
GROUP BY encounter_date, player_name, profession
) daily
