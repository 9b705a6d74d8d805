-- Per encounter id: sorted distinct player names, classes and commanders.
SELECT encounter_id,
    list_sort(list_distinct(list(name))) AS players,
    list_sort(list_distinct(list(profession) FILTER (WHERE profession IS NOT NULL))) AS professions,
    COALESCE(list_sort(list_distinct(list(name) FILTER (WHERE commander))), []) AS commanders
FROM (
    SELECT eiLogID AS encounter_id, players[i + 1].name AS name, players[i + 1].profession AS profession,
        players[i + 1].hasCommanderTag AS commander
    FROM (SELECT eiLogID, players, unnest(range(len(players))) AS i FROM combat_logs WHERE eiLogID IS NOT NULL) x
) t
WHERE name IS NOT NULL
GROUP BY encounter_id
