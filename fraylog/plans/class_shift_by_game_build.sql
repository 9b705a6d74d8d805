WITH counting AS (
    SELECT * FROM combat_logs WHERE eiLogID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eiLogID ORDER BY file_modified DESC, source_file DESC) = 1
), builds AS (
    SELECT gameBuild AS build, lag(gameBuild) OVER (ORDER BY gameBuild) AS previous_build
    FROM (SELECT DISTINCT gameBuild FROM counting WHERE gameBuild IS NOT NULL)
), elements AS (
    SELECT gameBuild AS build, unnest(players) AS p FROM counting WHERE gameBuild IS NOT NULL
), means AS (
    SELECT lower(trim(p.profession)) AS profession, build, p.name AS name, avg(p.dpsAll[1].dps) AS dps
    FROM elements WHERE p.name IS NOT NULL AND p.profession IS NOT NULL AND p.dpsAll[1].dps IS NOT NULL GROUP BY ALL
)
SELECT n.profession, n.build AS game_build, o.build AS previous_build, count(*) AS players,
       avg(o.dps) AS dps_before, avg(n.dps) AS dps_after, count(*) FILTER (WHERE n.dps > o.dps) AS improved
FROM means n JOIN builds b ON b.build = n.build
JOIN means o ON o.build = b.previous_build AND o.profession = n.profession AND o.name = n.name
GROUP BY n.profession, n.build, o.build
