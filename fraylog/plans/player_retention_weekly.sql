-- Weekly cohort retention (weeks start on Monday).
WITH active AS (
    SELECT DISTINCT player_name, CAST(date_trunc('week', encounter_date) AS DATE) AS week
    FROM player_encounters WHERE encounter_date IS NOT NULL
),
cohorts AS (SELECT player_name, min(week) AS cohort_week FROM active GROUP BY player_name)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_since, count(*) AS players
FROM active JOIN cohorts USING (player_name)
GROUP BY 1, 2
