SELECT db_name, tbl_name,
    CASE WHEN remnant OR NOT plain THEN 'SKIP' WHEN twin_id IS NULL THEN 'CREATE' ELSE 'LEAVE' END
        AS action,
    CASE WHEN action = 'SKIP' THEN NULL WHEN action = 'LEAVE' OR incomplete THEN 'ERROR'
        ELSE 'CALCULATED_SQL' END AS phase,
    if(phase = 'CALCULATED_SQL', moved_to, NULL) AS target_location,
    if(phase = 'CALCULATED_SQL', kind = 'MANAGED', NULL) AS sets_purge,
    if(phase = 'CALCULATED_SQL', part_count, NULL) AS partitions_added
FROM (SELECT *, tbl_id IN (SELECT tbl_id FROM all_partitions WHERE location IS NULL) AS incomplete
    FROM source_tables)
LEFT JOIN mapped_tables USING (tbl_id)
