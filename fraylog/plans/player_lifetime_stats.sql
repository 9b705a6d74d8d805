-- Per player and class summary over all rows (no date window).
SELECT player_name, profession,
    max(squad_group) AS squad_group,
    max(primary_role) AS primary_role,
    max(build_type) AS build_type,
    min(encounter_date) AS first_encounter_date,
    max(encounter_date) AS last_encounter_date,
    CAST(date_diff('day', min(encounter_date), max(encounter_date)) AS INTEGER) AS days_active,
    count(DISTINCT encounter_id) AS total_encounters,
    CAST(sign(sum(CAST(round(dps * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(dps * 1) AS HUGEINT))) * 1 + count(dps) * 1) // NULLIF(2 * count(dps) * 1, 0)) AS DOUBLE) AS avg_dps,
    sum(damage_dealt) AS total_damage_dealt,
    CAST(sign(sum(CAST(round(deaths * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(deaths * 1) AS HUGEINT))) * 100 + count(deaths) * 1) // NULLIF(2 * count(deaths) * 1, 0)) AS DOUBLE) / 100.0 AS avg_deaths_per_encounter,
    CAST(sign(sum(CAST(round(survival_ratio * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(survival_ratio * 100) AS HUGEINT))) * 100 + count(survival_ratio) * 100) // NULLIF(2 * count(survival_ratio) * 100, 0)) AS DOUBLE) / 100.0 AS avg_survival_ratio,
    CAST(sign(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * 10 + count(stability_uptime) * 100) // NULLIF(2 * count(stability_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_stability_uptime,
    CAST(sign(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(quickness_uptime * 100) AS HUGEINT))) * 10 + count(quickness_uptime) * 100) // NULLIF(2 * count(quickness_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_quickness_uptime,
    CAST(sign(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * 10 + count(cleanses_per_minute) * 100) // NULLIF(2 * count(cleanses_per_minute) * 100, 0)) AS DOUBLE) / 10.0 AS avg_cleanses_per_minute,
    CAST(sign(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) * 100 + count(cc_seconds) * 100) // NULLIF(2 * count(cc_seconds) * 100, 0)) AS DOUBLE) / 100.0 AS avg_cc_seconds
FROM player_encounters
GROUP BY player_name, profession
