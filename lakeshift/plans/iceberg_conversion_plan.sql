SELECT db_name, tbl_name, file_format,
    CASE WHEN list_contains(lines, 'STORED BY ICEBERG') OR handler LIKE '%HiveIcebergStorageHandler'
            THEN 'ALREADY_ICEBERG'
        WHEN kind <> 'EXTERNAL' THEN 'NOT_EXTERNAL'
        WHEN file_format NOT IN ('ORC', 'PARQUET', 'AVRO') THEN 'BAD_FORMAT'
        ELSE 'CONVERTABLE' END AS state,
    if(state = 'CONVERTABLE', concat('ALTER TABLE ', tbl_name,
        ' SET TBLPROPERTIES (''format-version''=''2'',',
        '''storage_handler''=''org.apache.iceberg.mr.hive.HiveIcebergStorageHandler''',
        ',''write.format.default''=''' || nullif(lower(file_format), 'parquet') || '''', ')'), NULL)
        AS statement
FROM candidates WHERE native
