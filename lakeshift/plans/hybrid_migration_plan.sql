SELECT db_name, tbl_name, part_count AS partition_count,
    CASE WHEN kind = 'ACID' THEN 'ACID' WHEN part_count > 100 THEN 'SQL' ELSE 'EXPORT_IMPORT' END
        AS route,
    CASE WHEN twin_id IS NOT NULL THEN 'EXISTS' WHEN part_count > 500 THEN 'TOO_MANY_PARTITIONS'
        ELSE 'READY' END AS status,
    status = 'READY' AND route = 'ACID' AS needs_transfer,
    status = 'READY' AND route <> 'EXPORT_IMPORT' AS needs_shadow
FROM candidates WHERE native
