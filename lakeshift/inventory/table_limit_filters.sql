SELECT db_name, tbl_name, if(measured, bytes, NULL) AS data_size, part_count AS partition_count,
    CASE WHEN part_count > 200 THEN 'PARTITIONS' WHEN data_size > 10737418240 THEN 'SIZE' END
        AS skip_reason,
    part_count <= 100 AS export_allowed, part_count <= 500 AS sql_allowed
FROM candidates JOIN table_sizes USING (tbl_id)
