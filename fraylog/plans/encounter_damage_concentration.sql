WITH players AS (
    SELECT encounter_id, player_name, sum(damage_dealt) AS damage FROM player_encounters GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY coalesce(damage, 0) DESC) AS place FROM players
)
SELECT encounter_id, count(*) AS players, CAST(sum(damage) AS BIGINT) AS group_damage,
       CAST(sum(coalesce(damage, 0)) FILTER (WHERE place <= 5) AS DOUBLE) / nullif(sum(damage), 0) AS top_five_share
FROM ranked GROUP BY encounter_id
