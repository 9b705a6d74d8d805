-- Per buff id: player rows carrying it and mean uptime/presence of the first matching entry.
WITH kept AS (
    SELECT players[i + 1] AS p, source_file, i
    FROM (SELECT source_file, eiLogID, players, unnest(range(len(players))) AS i FROM combat_logs) x
    WHERE eiLogID IS NOT NULL AND players[i + 1].name IS NOT NULL
),
entries AS (
    SELECT source_file, i, b.id AS buff_id, b.buffData[1] AS e, j
    FROM (SELECT source_file, i, p.buffUptimes[j + 1] AS b, j
          FROM (SELECT *, unnest(range(len(p.buffUptimes))) AS j FROM kept) y) z
    WHERE b.id IS NOT NULL
),
firsts AS (SELECT buff_id, arg_min({'e': e}, j).e AS e FROM entries GROUP BY source_file, i, buff_id)
SELECT buff_id, count(*) AS player_rows,
    CAST(round(avg(CAST(e.uptime AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_uptime,
    CAST(round(avg(CAST(e.presence AS DECIMAL(24,6))), 2) AS DOUBLE) AS avg_presence
FROM firsts
GROUP BY buff_id
