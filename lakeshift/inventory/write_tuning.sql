SELECT db_name, tbl_name, bytes // files < target_file_bytes // 2 AS small_files,
    if(small_files AND is_partitioned, target_file_bytes // 2, target_file_bytes * 2)
        AS max_split_bytes,
    if(part_count = 0, 0, bytes // part_count // target_file_bytes - 1) AS ratio,
        ratio >= 1 AS spread,
    if(part_count > 1000, 6 * part_count // 5, NULL) AS max_partitions,
    if(part_count > 1000 AND spread, ratio * part_count + 20, max_partitions) AS writers
FROM candidates JOIN table_sizes USING (tbl_id) WHERE files > 0
