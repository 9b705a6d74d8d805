-- Daily player rows per base profession (through the specialization list), plus unknown.
SELECT encounter_date,
    count(*) FILTER (WHERE s.profession = 'Warden') AS warden,
    count(*) FILTER (WHERE s.profession = 'Bladecaller') AS bladecaller,
    count(*) FILTER (WHERE s.profession = 'Runesmith') AS runesmith,
    count(*) FILTER (WHERE s.profession = 'Tidebinder') AS tidebinder,
    count(*) FILTER (WHERE s.profession = 'Hexweaver') AS hexweaver,
    count(*) FILTER (WHERE s.profession = 'Stormherald') AS stormherald,
    count(*) FILTER (WHERE s.profession = 'Gravekeeper') AS gravekeeper,
    count(*) FILTER (WHERE s.profession = 'Skyranger') AS skyranger,
    count(*) FILTER (WHERE s.profession = 'Ironclad') AS ironclad,
    count(*) FILTER (WHERE s.profession IS NULL) AS unknown
FROM player_encounters r LEFT JOIN specializations s ON r.profession = s.spec_name
WHERE encounter_date IS NOT NULL
GROUP BY encounter_date
