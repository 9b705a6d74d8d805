-- Daily per-class roll-up over the player-encounter rows.
SELECT encounter_date, profession,
    count(DISTINCT player_name) AS unique_players,
    count(DISTINCT encounter_id) AS total_encounters,
    CAST(sign(sum(CAST(round(dps * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(dps * 1) AS HUGEINT))) * 1 + count(dps) * 1) // NULLIF(2 * count(dps) * 1, 0)) AS DOUBLE) AS avg_dps,
    CAST(sign(sum(CAST(round(damage_dealt * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(damage_dealt * 1) AS HUGEINT))) * 1 + count(damage_dealt) * 1) // NULLIF(2 * count(damage_dealt) * 1, 0)) AS DOUBLE) AS avg_damage_dealt,
    CAST(sign(sum(CAST(round(power_damage_pct * 10) AS HUGEINT))) * ((2 * abs(sum(CAST(round(power_damage_pct * 10) AS HUGEINT))) * 10 + count(power_damage_pct) * 10) // NULLIF(2 * count(power_damage_pct) * 10, 0)) AS DOUBLE) / 10.0 AS avg_power_pct,
    CAST(sign(sum(CAST(round(condi_damage_pct * 10) AS HUGEINT))) * ((2 * abs(sum(CAST(round(condi_damage_pct * 10) AS HUGEINT))) * 10 + count(condi_damage_pct) * 10) // NULLIF(2 * count(condi_damage_pct) * 10, 0)) AS DOUBLE) / 10.0 AS avg_condi_pct,
    CAST(sign(sum(CAST(round(deaths * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(deaths * 1) AS HUGEINT))) * 100 + count(deaths) * 1) // NULLIF(2 * count(deaths) * 1, 0)) AS DOUBLE) / 100.0 AS avg_deaths,
    CAST(sign(sum(CAST(round(survival_ratio * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(survival_ratio * 100) AS HUGEINT))) * 100 + count(survival_ratio) * 100) // NULLIF(2 * count(survival_ratio) * 100, 0)) AS DOUBLE) / 100.0 AS avg_survival_ratio,
    CAST(sign(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(stability_uptime * 100) AS HUGEINT))) * 10 + count(stability_uptime) * 100) // NULLIF(2 * count(stability_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_stability_uptime,
    CAST(sign(sum(CAST(round(might_uptime * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(might_uptime * 100) AS HUGEINT))) * 10 + count(might_uptime) * 100) // NULLIF(2 * count(might_uptime) * 100, 0)) AS DOUBLE) / 10.0 AS avg_might_uptime,
    CAST(sign(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cleanses_per_minute * 100) AS HUGEINT))) * 10 + count(cleanses_per_minute) * 100) // NULLIF(2 * count(cleanses_per_minute) * 100, 0)) AS DOUBLE) / 10.0 AS avg_cleanses_per_minute,
    CAST(sign(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(cc_seconds * 100) AS HUGEINT))) * 100 + count(cc_seconds) * 100) // NULLIF(2 * count(cc_seconds) * 100, 0)) AS DOUBLE) / 100.0 AS avg_cc_seconds
FROM player_encounters
GROUP BY encounter_date, profession
