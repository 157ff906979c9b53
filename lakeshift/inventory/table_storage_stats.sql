SELECT env, db_name, tbl_name, dirs AS dir_count, files AS file_count, bytes AS data_size,
    bytes // nullif(files, 0) AS avg_file_size, files = 0 AS is_empty
FROM all_tables t LEFT JOIN table_sizes s ON s.tbl_id = t.tbl_id AND measured WHERE native
