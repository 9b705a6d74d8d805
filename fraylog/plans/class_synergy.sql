WITH counting AS (
    SELECT * FROM parsed_logs WHERE eiLogID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eiLogID ORDER BY file_modified DESC, source_file DESC) = 1
), elements AS (
    SELECT eiLogID, success, unnest(players) AS p FROM counting WHERE success IS NOT NULL
), squads AS (
    SELECT eiLogID, success, p."group" AS squad,
           list_distinct(list(lower(trim(p.profession))) FILTER (WHERE p.profession IS NOT NULL)) AS classes
    FROM elements WHERE p.name IS NOT NULL AND p."group" IS NOT NULL GROUP BY ALL
), held AS (
    SELECT eiLogID, squad, success, unnest(classes) AS class FROM squads
), pairs AS (
    SELECT DISTINCT a.class AS class_a, b.class AS class_b
    FROM held a JOIN held b ON a.eiLogID = b.eiLogID AND a.squad = b.squad AND a.class < b.class
), judged AS (
    SELECT class_a, class_b, success,
           CAST(list_contains(classes, class_a) AS INTEGER) + CAST(list_contains(classes, class_b) AS INTEGER) AS n
    FROM pairs CROSS JOIN squads WHERE classes IS NOT NULL
)
SELECT class_a, class_b, count(*) FILTER (WHERE n = 2) AS together,
       avg(CAST(success AS INTEGER)) FILTER (WHERE n = 2) AS win_rate_together,
       count(*) FILTER (WHERE n = 1) AS apart, avg(CAST(success AS INTEGER)) FILTER (WHERE n = 1) AS win_rate_apart
FROM judged GROUP BY class_a, class_b
