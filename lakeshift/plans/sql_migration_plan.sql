SELECT db_name, tbl_name,
    CASE WHEN twin_id IS NOT NULL THEN 'EXISTS' WHEN part_count > 500 THEN 'TOO_MANY_PARTITIONS'
        ELSE 'READY' END AS status,
    if(status = 'READY', 'mig_shadow_' || tbl_name, NULL) AS shadow_name,
    if(status = 'READY', location, NULL) AS shadow_location,
    if(status = 'READY', moved_to, NULL) AS target_location,
    'FROM ' || shadow_name || ' INSERT OVERWRITE TABLE ' || tbl_name || if(len(part_cols) = 0,
        ' SELECT *', ' PARTITION (' || quoted || ') SELECT * DISTRIBUTE BY ' || quoted)
            AS load_statement,
    'DROP TABLE IF EXISTS ' || shadow_name AS cleanup_statement
FROM (SELECT *, array_to_string(['`' || c || '`' FOR c IN part_cols], ',') AS quoted
    FROM candidates)
JOIN mapped_tables USING (tbl_id) WHERE plain
