SELECT db_name, own_type AS table_type, namespace || base AS source_dir,
    count(DISTINCT tbl_name) AS table_count, min(tbl_name) AS first_table,
    count(part_name) AS stray_partitions
FROM base_folders GROUP BY ALL
