-- Player rows by class and role with subtotals and the grand total.
SELECT profession, primary_role, CAST(grouping(profession, primary_role) AS INTEGER) AS grouping_level, count(*) AS rows
FROM player_encounters
GROUP BY CUBE (profession, primary_role)
