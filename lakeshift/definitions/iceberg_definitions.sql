SELECT db_name, tbl_name, file_format AS source_format,
    if(serde IS NULL, NULL, array_to_string([
        CASE WHEN i = 1 THEN 'CREATE EXTERNAL TABLE `' || tbl_name || '`('
            WHEN i = serde_at THEN 'STORED BY ICEBERG'
            WHEN i IN (serde_at + 1, reader_at, reader_at + 1, writer_at, writer_at + 1) THEN NULL
            ELSE l END FOR l, i IN head], e'\n')) AS head_text
FROM (
    SELECT *, list_position(head, 'ROW FORMAT SERDE') AS serde_at,
        list_position(head, 'STORED AS INPUTFORMAT') AS reader_at,
        list_position(head, 'OUTPUTFORMAT') AS writer_at
    FROM candidates WHERE native AND len([l FOR l IN lines IF l ^@ 'STORED BY']) = 0)
