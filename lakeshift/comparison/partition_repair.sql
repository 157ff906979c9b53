WITH segments AS (
    SELECT tbl_id, part_cols, size_bytes,
        string_split(dir_path[length(location) + 2:], '/')[:len(part_cols)] AS leading_folders
    FROM all_tables JOIN files_under ON folder = location
), found AS (
    SELECT tbl_id, array_to_string(leading_folders, '/') AS part_name, count(*) AS file_count,
        sum(size_bytes)::BIGINT AS data_size
    FROM segments
    WHERE len([c FOR c, i IN part_cols IF leading_folders[i] ^@ (c || '=')]) = len(part_cols)
    GROUP BY tbl_id, leading_folders
), differences AS (
    SELECT tbl_id, part_name, 'ADD' AS action, file_count, data_size
    FROM found ANTI JOIN meta_partitions USING (tbl_id, part_name)
    UNION ALL SELECT tbl_id, part_name, 'NO_FILES', 0, 0
    FROM folders ANTI JOIN found USING (tbl_id, part_name)
    WHERE location = table_location || '/' || part_name
)
SELECT env, db_name, tbl_name, part_name, action, file_count, data_size
FROM differences JOIN all_tables USING (tbl_id) WHERE plain AND len(part_cols) > 0
