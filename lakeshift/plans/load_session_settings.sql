WITH tuned AS (
    SELECT *, array_to_string(['`' || c || '`' FOR c IN part_cols], ',') AS quoted,
        bytes // nullif(files, 0) < target_file_bytes // 2 AS small_files,
        bytes // nullif(part_count, 0) // target_file_bytes - 1 AS ratio,
        if(files > 0 AND part_count > 1000, 6 * part_count // 5, NULL) AS max_partitions,
        if(part_count > 1000 AND ratio >= 1, ratio * part_count + 20, max_partitions) AS writers
    FROM candidates JOIN table_sizes USING (tbl_id) WHERE len(part_cols) > 0
)
SELECT db_name, tbl_name, load_style, source_version,
    concat_ws(e'\n',
        if(small_files, 'SET tez.grouping.max-size=' || target_file_bytes // 2, NULL),
        'SET hive.exec.max.dynamic.partitions=' || max_partitions,
        'SET hive.exec.reducers.max=' || writers,
        if(serde_type = 'TEXT', 'SET hive.exec.compress.output=false', NULL),
        'SET hive.stats.autogather=false', 'SET hive.stats.column.autogather=false',
        if(source_version = 'LEGACY', NULL,
            'SET hive.optimize.sort.dynamic.partition=' || (load_style = 'SORTED')),
        if(source_version = 'CURRENT', 'SET hive.optimize.sort.dynamic.partition.threshold='
            || CASE load_style WHEN 'SORTED' THEN 0 WHEN 'DISTRIBUTED' THEN -1 END, NULL)
    ) AS settings_text,
    format('FROM mig_shadow_{0} INSERT OVERWRITE TABLE {0} PARTITION ({1}) SELECT *',
        tbl_name, quoted)
        || if(load_style = 'DISTRIBUTED', ' DISTRIBUTE BY ' || quoted, '') AS load_statement
FROM tuned, (VALUES ('PLAIN'), ('SORTED'), ('DISTRIBUTED')) styles (load_style),
    (VALUES ('LEGACY'), ('EARLY_3'), ('CURRENT')) versions (source_version)
