-- Rows whose DPS lies three or more sample standard deviations from the class mean.
WITH stats AS (
    SELECT profession, avg(dps) AS mu, stddev_samp(dps) AS sd, count(*) AS n
    FROM player_encounters WHERE dps IS NOT NULL GROUP BY profession
)
SELECT encounter_id, player_name, r.profession, dps, round((dps - mu) / sd, 2) AS z
FROM player_encounters r JOIN stats s ON r.profession IS NOT DISTINCT FROM s.profession
WHERE dps IS NOT NULL AND n >= 2 AND sd > 0 AND abs((dps - mu) / sd) >= 3
