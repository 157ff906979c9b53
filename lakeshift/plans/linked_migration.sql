SELECT db_name, tbl_name, action,
    if(action = 'NOTHING' OR action = 'LEAVE' AND schema_text <> twin_schema_text,
        'ERROR', 'CALCULATED_SQL') AS phase,
    if(creates, location, NULL) AS target_location,
        if(creates, kind = 'MANAGED', NULL) AS legacy_managed,
    if(creates, false, NULL) AS sets_purge, if(creates, is_partitioned, NULL) AS needs_repair
FROM (
    SELECT *, CASE WHEN kind = 'ACID' THEN 'NOTHING' WHEN twin_id IS NULL THEN 'CREATE'
            WHEN schema_text = twin_schema_text OR twin_purging THEN 'LEAVE' ELSE 'REPLACE' END
                AS action,
        action IN ('CREATE', 'REPLACE') AS creates
    FROM candidates WHERE native)
