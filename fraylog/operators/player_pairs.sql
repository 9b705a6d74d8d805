-- Unordered pairs of distinct player names sharing at least 5 distinct encounters.
WITH members AS (SELECT DISTINCT encounter_id, player_name FROM player_encounters)
SELECT a.player_name AS player_a, b.player_name AS player_b, count(*) AS shared_encounters
FROM members a JOIN members b ON a.encounter_id = b.encounter_id AND a.player_name < b.player_name
GROUP BY 1, 2
HAVING count(*) >= 5
