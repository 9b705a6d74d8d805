-- For every date with rows: each player's distinct encounters, mean DPS and damage over the 31 dates ending there.
WITH dated AS (SELECT * FROM player_encounters WHERE encounter_date IS NOT NULL),
days AS (SELECT DISTINCT encounter_date AS as_of FROM dated)
SELECT as_of, player_name, profession, count(DISTINCT encounter_id) AS total_encounters,
    CASE WHEN count(dps) > 0 THEN CAST(sign(sum(dps)) * ((2 * abs(CAST(sum(dps) AS HUGEINT)) + count(dps)) // (2 * count(dps))) AS DOUBLE) END AS avg_dps,
    CAST(sum(damage_dealt) AS BIGINT) AS total_damage_dealt
FROM days JOIN dated ON dated.encounter_date BETWEEN days.as_of - INTERVAL 30 DAY AND days.as_of
GROUP BY as_of, player_name, profession
