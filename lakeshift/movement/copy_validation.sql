SELECT * EXCLUDE (source_charge),
    CASE WHEN target_rows = 0 THEN 'MISSING' WHEN source_rows = 0 THEN 'OUTDATED'
        WHEN missing_rows + extra_rows = 0 THEN 'EQUAL' ELSE 'DIFFERENT' END AS verdict
FROM payload_differences
