-- Daily top five providers of each tracked boon by rounded average generation.
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY encounter_date, boon ORDER BY avg_generation DESC) AS INTEGER) AS rank
    FROM (
        SELECT encounter_date, boon, player_name, CAST(sign(sum(CAST(round(generation * 100) AS HUGEINT))) * ((2 * abs(sum(CAST(round(generation * 100) AS HUGEINT))) * 100 + count(generation) * 100) // NULLIF(2 * count(generation) * 100, 0)) AS DOUBLE) / 100.0 AS avg_generation
        FROM (SELECT encounter_date, 'stability' AS boon, player_name, stability_generation AS generation FROM player_encounters WHERE encounter_date IS NOT NULL UNION ALL SELECT encounter_date, 'resistance' AS boon, player_name, resistance_generation AS generation FROM player_encounters WHERE encounter_date IS NOT NULL UNION ALL SELECT encounter_date, 'aegis' AS boon, player_name, aegis_generation AS generation FROM player_encounters WHERE encounter_date IS NOT NULL UNION ALL SELECT encounter_date, 'quickness' AS boon, player_name, quickness_generation AS generation FROM player_encounters WHERE encounter_date IS NOT NULL UNION ALL SELECT encounter_date, 'might' AS boon, player_name, might_generation AS generation FROM player_encounters WHERE encounter_date IS NOT NULL) g
        GROUP BY encounter_date, boon, player_name
    ) a
    WHERE avg_generation > 0
) t WHERE rank <= 5
