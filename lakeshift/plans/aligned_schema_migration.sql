WITH derived AS (
    SELECT base AS source_prefix, min(external_home) AS target_prefix, 'AUTO' AS origin
    FROM base_folders JOIN homes USING (db_name)
    WHERE plan_problem IS NULL AND base <> ''
        AND base NOT IN (SELECT source_prefix FROM location_map)
        AND NOT (base || '/')
            ^@ (if(own_type = 'EXTERNAL_TABLE', external_home, managed_home) || '/')
    GROUP BY base
), merged AS (
    SELECT source_prefix,
        max(target_prefix) FILTER (table_type = 'EXTERNAL_TABLE') AS target_prefix,
        'USER' AS origin
    FROM location_map GROUP BY source_prefix
    UNION ALL FROM derived
), matches AS (
    SELECT path, origin, target_prefix || path[length(source_prefix) + 1:] AS mapped_path
    FROM (SELECT DISTINCT path FROM folders), merged
    WHERE (path || '/') ^@ (source_prefix || '/')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY length(source_prefix) DESC) = 1
), placed AS (
    SELECT *, CASE WHEN location IS NULL THEN 'UNKNOWN' WHEN mapped_path IS NOT NULL THEN origin
            WHEN NOT in_table THEN 'UNMAPPABLE' ELSE 'ALIGNED' END AS rule,
        if(rule = 'ALIGNED', concat_ws('/', external_home, tbl_name, part_name), mapped_path)
            AS new_path
    FROM folders JOIN homes USING (db_name) LEFT JOIN matches USING (path)
    WHERE tbl_id IN (SELECT tbl_id FROM candidates WHERE plain AND twin_id IS NULL)
)
SELECT db_name, tbl_name, part_name, rule, 'hdfs://newlake' || new_path AS new_location,
    NOT (new_path || '/') ^@ (external_home || '/') AS outside_home,
    CASE WHEN bool_or(part_name IS NULL AND NOT suffix('/' || path, '/' || tbl_name)) OVER own
            THEN 'NAME_MISMATCH'
        WHEN bool_or(new_path IS NULL) OVER own THEN 'UNTRANSLATABLE' ELSE 'READY' END AS status
FROM placed WINDOW own AS (PARTITION BY tbl_id)
