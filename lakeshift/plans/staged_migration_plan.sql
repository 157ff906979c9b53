WITH covered AS (
    SELECT *, [s FOR s IN ['DROP_TRANSFER', 'CREATE_TRANSFER', 'LOAD_TRANSFER', 'DROP_SHADOW',
        'CREATE_SHADOW', if(len(part_cols) > 0, 'REPAIR_SHADOW', NULL),
        if(twin_id IS NULL, NULL, 'DROP_TARGET'), 'CREATE_TARGET', 'LOAD_TARGET', 'CLEAN_TRANSFER',
        'CLEAN_SHADOW'] IF s IS NOT NULL] AS steps
    FROM candidates JOIN mapped_tables USING (tbl_id)
    WHERE part_count <= 500 AND coalesce(twin_kind, 'ACID') = 'ACID'
)
SELECT db_name, tbl_name, step, seq::INT AS seq, if(step LIKE '%TRANSFER', 'LEFT', 'RIGHT') AS env,
    CASE WHEN step LIKE '%TRANSFER' THEN 'mig_transfer_' WHEN step LIKE '%SHADOW' THEN 'mig_shadow_'
        ELSE '' END || tbl_name AS object_name,
    CASE WHEN step IN ('CREATE_TRANSFER', 'CREATE_SHADOW')
            THEN 's3a://stage.example/working/run1/' || db_name || '/' || tbl_name
        WHEN step = 'CREATE_TARGET' AND kind <> 'ACID' THEN moved_to END AS object_location
FROM (SELECT *, unnest(steps) AS step, generate_subscripts(steps, 1) AS seq FROM covered)
