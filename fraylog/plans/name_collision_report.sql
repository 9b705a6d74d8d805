-- Display names used by two or more accounts.
SELECT player_name, count(DISTINCT player_account) AS account_count,
    list_sort(list_distinct(list(player_account) FILTER (WHERE player_account IS NOT NULL))) AS accounts
FROM player_encounters
GROUP BY player_name
HAVING count(DISTINCT player_account) >= 2
