WITH facts AS (
    SELECT c.tbl_id, bool_or(p.location IS NULL) AS incomplete,
        count(*) FILTER (t.part_id IS NULL) AS lacking
    FROM candidates c JOIN all_partitions p USING (tbl_id)
    LEFT JOIN meta_partitions t ON t.tbl_id = twin_id AND t.part_name = p.part_name GROUP BY ALL
)
SELECT db_name, tbl_name,
    CASE WHEN twin_id IS NULL THEN 'CREATE'
        WHEN schema_text = twin_schema_text THEN if(is_partitioned, 'AMEND_PARTS', 'LEAVE')
        ELSE if(twin_purging, 'LEAVE', 'REPLACE') END AS action,
    if(action = 'LEAVE' OR incomplete, 'ERROR', 'CALCULATED_SQL') AS phase,
    CASE WHEN phase = 'ERROR' THEN 0 WHEN action = 'AMEND_PARTS' THEN coalesce(lacking, 0)
        ELSE part_count END AS partitions_to_add,
    if(phase <> 'ERROR' AND action IN ('CREATE', 'REPLACE'), moved_to, NULL) AS target_location
FROM candidates JOIN mapped_tables USING (tbl_id) LEFT JOIN facts USING (tbl_id)
WHERE plain AND coalesce(twin_kind, 'EXTERNAL') IN ('EXTERNAL', 'MANAGED')
UNION ALL
SELECT db_name, tbl_name, 'DROP', 'CALCULATED_SQL', 0, NULL
FROM all_tables ANTI JOIN source_tables USING (db_name, tbl_name)
WHERE plain AND NOT remnant AND db_name IN (SELECT db_name FROM meta_dbs WHERE env = 'LEFT')
