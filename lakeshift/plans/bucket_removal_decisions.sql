SELECT db_name, tbl_name, buckets AS buckets_before,
    CASE WHEN trim(prop['acid_inplace'], e' \t\r\n') <> '' THEN 'DONE_BEFORE'
        WHEN buckets > 2 THEN 'BUCKETS_INTENDED'
        WHEN part_count > 500 THEN 'TOO_MANY_PARTITIONS' ELSE 'READY' END AS status,
    if(status = 'READY', format('ALTER TABLE {0} RENAME TO {0}_archive', tbl_name), NULL)
        AS rename_statement,
    if(status = 'READY', format('FROM {0}_archive INSERT OVERWRITE TABLE {0}', tbl_name) || if(
        len(part_cols) = 0,
        ' SELECT *',
        format(' PARTITION ({0}) SELECT * DISTRIBUTE BY {0}', quoted)
    ), NULL) AS load_statement,
    if(status = 'READY', format('DROP TABLE IF EXISTS {}_archive', tbl_name), NULL)
        AS cleanup_statement
FROM (SELECT *, array_to_string(['`' || c || '`' FOR c IN part_cols], ',') AS quoted
    FROM candidates)
WHERE kind = 'ACID'
