-- Daily performance per base profession with the elite specialization share.
SELECT encounter_date, s.profession AS base_profession, count(*) AS player_rows,
    count(DISTINCT player_name) AS unique_players,
    CAST(sign(sum(CAST(round(dps * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round(dps * 1) AS HUGEINT))) * 1 + count(dps) * 1) // NULLIF(2 * count(dps) * 1, 0)) AS DOUBLE) AS avg_dps,
    CASE WHEN s.profession IS NOT NULL THEN CASE WHEN count(*) <> 0 THEN CAST(sign(CAST(count(*) FILTER (WHERE s.elite) AS HUGEINT) * 10000) * sign(CAST(count(*) AS HUGEINT)) * ((2 * abs(CAST(count(*) FILTER (WHERE s.elite) AS HUGEINT) * 10000) + abs(CAST(count(*) AS HUGEINT))) // (2 * abs(CAST(count(*) AS HUGEINT)))) AS DOUBLE) / 10000.0 END END AS elite_share
FROM player_encounters r LEFT JOIN specializations s ON r.profession = s.spec_name
GROUP BY encounter_date, s.profession
