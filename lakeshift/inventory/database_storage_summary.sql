SELECT *, nullif(data_size, 0) // nullif(file_count, 0) AS avg_file_size
FROM (
    SELECT env, db_name, count(t.tbl_id) AS table_count,
        coalesce(sum(parts), 0)::BIGINT AS partition_count,
            coalesce(sum(dirs), 0)::BIGINT AS dir_count,
        coalesce(sum(files), 0)::BIGINT AS file_count, coalesce(sum(bytes), 0)::BIGINT AS data_size
    FROM meta_dbs LEFT JOIN all_tables t USING (env, db_name)
    LEFT JOIN (SELECT tbl_id, count(*) AS parts FROM meta_partitions GROUP BY ALL) USING (tbl_id)
    LEFT JOIN table_sizes s ON s.tbl_id = t.tbl_id AND measured
    GROUP BY ALL)
