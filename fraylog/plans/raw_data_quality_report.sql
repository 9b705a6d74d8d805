-- Logs and player entries failing each named data-quality check.
WITH logs AS (SELECT * FROM parsed_logs),
ids AS (SELECT eiLogID, count(*) AS n FROM combat_logs WHERE eiLogID IS NOT NULL GROUP BY eiLogID),
elements AS (SELECT players[i + 1] AS p FROM (SELECT players, unnest(range(len(players))) AS i FROM combat_logs) x)
SELECT 'null_log_id' AS "check", 'log' AS scope, count(*) FILTER (WHERE eiLogID IS NULL) AS offending, count(*) AS checked FROM logs
UNION ALL SELECT 'repeated_log_id', 'log', (SELECT COALESCE(sum(n), 0) FROM ids WHERE n >= 2), count(*) FROM logs
UNION ALL SELECT 'unparseable_start', 'log', count(*) FILTER (WHERE encounter_time IS NULL), count(*) FROM logs
UNION ALL SELECT 'bad_duration', 'log', count(*) FILTER (WHERE durationMS IS NULL OR durationMS <= 0), count(*) FROM logs
UNION ALL SELECT 'no_players', 'log', count(*) FILTER (WHERE players IS NULL OR len(players) = 0), count(*) FROM logs
UNION ALL SELECT 'null_player_name', 'player', count(*) FILTER (WHERE p.name IS NULL), count(*) FROM elements
UNION ALL SELECT 'untrimmed_name', 'player', count(*) FILTER (WHERE p.name <> regexp_replace(p.name, '^\s+|\s+$', '', 'g')), count(*) FROM elements
UNION ALL SELECT 'missing_defenses', 'player', count(*) FILTER (WHERE p.defenses IS NULL OR len(p.defenses) = 0), count(*) FROM elements
UNION ALL SELECT 'missing_dps_all', 'player', count(*) FILTER (WHERE p.dpsAll IS NULL OR len(p.dpsAll) = 0), count(*) FROM elements
UNION ALL SELECT 'repeated_buff_id', 'player',
    count(*) FILTER (WHERE len(list_distinct(list_filter(list_transform(p.buffUptimes, lambda b: b.id), lambda i: i IS NOT NULL)))
                         < len(list_filter(list_transform(p.buffUptimes, lambda b: b.id), lambda i: i IS NOT NULL))),
    count(*) FROM elements
