WITH needed AS (
    SELECT *, coalesce(target_dir IN (SELECT folder FROM files_under), false) AS folder_exists
    FROM (SELECT db_name, tbl_name, part_name, moved_to AS target_dir FROM mapped
            WHERE candidate AND plain
        UNION ALL SELECT db_name, NULL, NULL, 'hdfs://newlake' || external_home FROM homes)
),
counted AS (
    SELECT db_name, tbl_name, target_dir, folder_exists,
        (SELECT count(p.part_name) FROM needed p WHERE NOT p.folder_exists AND p.db_name = n.db_name
            AND p.tbl_name = coalesce(n.tbl_name, p.tbl_name)) AS partitions_missing
    FROM needed n WHERE part_name IS NULL
)
SELECT *,
    CASE WHEN db_name IN (SELECT db_name FROM needed WHERE tbl_name IS NULL AND NOT folder_exists)
            THEN 'NO_DATABASE_FOLDER'
        WHEN tbl_name IS NULL THEN 'READY' WHEN NOT folder_exists THEN 'NO_TABLE_FOLDER'
        WHEN partitions_missing > 0 THEN 'PARTITIONS_MISSING' ELSE 'READY' END AS status
FROM counted
