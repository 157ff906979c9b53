SELECT db_name, tbl_name, part_name, problem, location AS partition_location,
    count(*) OVER t AS table_problems, bool_or(problem <> 'OUTSIDE_TABLE') OVER t AS fails_strict
FROM (
    SELECT *, CASE WHEN location IS NULL THEN 'UNKNOWN_LOCATION'
        WHEN NOT suffix(location, '/' || part_name) THEN 'FOLDER_NAME'
        WHEN NOT suffix(location, '/' || tbl_name || '/' || part_name) THEN 'TABLE_FOLDER'
        WHEN NOT in_table THEN 'OUTSIDE_TABLE' END AS problem
    FROM folders WHERE env = 'LEFT' AND part_name IS NOT NULL)
WHERE problem IS NOT NULL WINDOW t AS (PARTITION BY tbl_id)
