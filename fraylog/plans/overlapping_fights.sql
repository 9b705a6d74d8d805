WITH counting AS (
    SELECT * FROM parsed_logs WHERE eiLogID IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY eiLogID ORDER BY file_modified DESC, source_file DESC) = 1
), fights AS (
    SELECT eiLogID, epoch_ms(encounter_time) AS start, epoch_ms(encounter_time) + durationMS AS ends,
           list_distinct(list_filter(list_transform(players, lambda p: p.account), lambda a: a IS NOT NULL)) AS accounts
    FROM counting WHERE encounter_time IS NOT NULL AND durationMS > 0
)
SELECT a.eiLogID AS encounter_a, b.eiLogID AS encounter_b,
       CAST(len(list_intersect(a.accounts, b.accounts)) AS BIGINT) AS shared_accounts,
       least(a.ends, b.ends) - greatest(a.start, b.start) AS overlap_ms
FROM fights a JOIN fights b ON a.eiLogID < b.eiLogID AND a.start < b.ends AND b.start < a.ends
WHERE len(list_intersect(a.accounts, b.accounts)) > 0
