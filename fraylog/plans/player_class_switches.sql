-- Days on which a player's main class (most rows that day, ties to the smallest name) differs
-- from the main class of their previous active day.
WITH per_class AS (
    SELECT player_name, encounter_date, profession, count(*) AS n
    FROM player_encounters WHERE encounter_date IS NOT NULL AND profession IS NOT NULL
    GROUP BY player_name, encounter_date, profession
),
main AS (
    SELECT player_name, encounter_date, profession FROM (
        SELECT *, row_number() OVER (PARTITION BY player_name, encounter_date ORDER BY n DESC, profession) AS r
        FROM per_class) t
    WHERE r = 1
),
seq AS (
    SELECT player_name, encounter_date, profession,
        lag(encounter_date) OVER (PARTITION BY player_name ORDER BY encounter_date) AS previous_date,
        lag(profession) OVER (PARTITION BY player_name ORDER BY encounter_date) AS previous_profession
    FROM main
)
SELECT player_name, encounter_date, previous_date, previous_profession, profession
FROM seq WHERE previous_profession IS NOT NULL AND previous_profession <> profession
