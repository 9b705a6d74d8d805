-- Distinct supports, damage dealers and cleansers per day and sub-squad.
SELECT *, CASE WHEN support_ratio >= 0.3 AND support_ratio <= 0.5 THEN 'Balanced'
         WHEN support_ratio < 0.3 THEN 'DPS Heavy'
         ELSE 'Support Heavy' END AS squad_balance
FROM (
SELECT *, CASE WHEN squad_size <> 0 THEN CAST(sign(CAST(support_count AS HUGEINT) * 100) * sign(CAST(squad_size AS HUGEINT)) * ((2 * abs(CAST(support_count AS HUGEINT) * 100) + abs(CAST(squad_size AS HUGEINT))) // (2 * abs(CAST(squad_size AS HUGEINT)))) AS DOUBLE) / 100.0 END AS support_ratio
FROM (
SELECT encounter_date, squad_group,
    count(DISTINCT player_name) AS squad_size,
    count(DISTINCT CASE WHEN contains(primary_role, 'Support') THEN player_name END) AS support_count,
    count(DISTINCT CASE WHEN primary_role = 'DPS' THEN player_name END) AS dps_count,
    count(DISTINCT CASE WHEN contains(primary_role, 'Cleanser') THEN player_name END) AS cleanser_count
FROM player_encounters
GROUP BY encounter_date, squad_group
) counts
) ratios
