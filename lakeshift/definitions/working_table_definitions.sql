SELECT db_name, tbl_name, working_role, 'mig_' || lower(working_role) || '_' || tbl_name
    AS working_name,
    array_to_string([CASE i WHEN 1 THEN 'CREATE EXTERNAL TABLE IF NOT EXISTS `' || working_name
        || '`('
        WHEN location_at + 1 THEN folder WHEN path_at THEN '''path''=' || folder || l[-1]
        ELSE l END FOR l, i IN head], e'\n') AS head_text,
    working_role = 'TRANSFER' AS sets_purge
FROM (
    SELECT *, unnest(['TRANSFER', 'SHADOW']) AS working_role,
        list_position(head, 'LOCATION') AS location_at,
        '''s3a://stage.example/working/run1/' || db_name || '/' || tbl_name || '''' AS folder
    FROM candidates LEFT JOIN serde_paths USING (tbl_id) WHERE native)
