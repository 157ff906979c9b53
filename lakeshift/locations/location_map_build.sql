WITH away AS (
    SELECT * FROM base_folders JOIN homes USING (db_name)
    WHERE plan_problem IS NULL AND base <> '' AND base NOT IN (SELECT source_prefix
        FROM location_map)
        AND NOT (base || '/') ^@ (if(own_type = 'EXTERNAL_TABLE', external_home, managed_home)
            || '/')
), proposals AS (
    SELECT base, 'EXTERNAL_TABLE' AS table_type, external_home AS home FROM away
    UNION SELECT base, own_type, managed_home FROM away WHERE own_type = 'MANAGED_TABLE'
)
SELECT *, 'USER' AS origin, 1::BIGINT AS target_count FROM location_map
UNION ALL SELECT base, table_type, min(home), 'AUTO', count(*) FROM proposals GROUP BY base,
    table_type
