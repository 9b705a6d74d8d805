WITH long AS (
    UNPIVOT (SELECT encounter_id, squad_group, player_name, stability_generation AS stability, resistance_generation AS resistance,
                    aegis_generation AS aegis, quickness_generation AS quickness, might_generation AS might
             FROM player_encounters)
    ON stability, resistance, aegis, quickness, might INTO NAME boon VALUE generation
), members AS (
    SELECT encounter_id, squad_group, boon, player_name, round(sum(generation), 2) AS generation FROM long GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY encounter_id, squad_group, boon ORDER BY generation DESC, player_name) AS place
    FROM members
)
SELECT encounter_id, squad_group, boon, count(*) AS members,
       CASE WHEN sum(generation) > 0 THEN max(player_name) FILTER (WHERE place = 1) END AS top_member,
       CASE WHEN sum(generation) > 0 THEN max(generation) / sum(generation) END AS top_share
FROM ranked GROUP BY encounter_id, squad_group, boon
