WITH paired AS (
    SELECT db_name, tbl_name, s.tbl_id, s.part_count, s.location, s.schema_text,
        array_to_string(['`' || c || '`' FOR c IN s.part_cols], ',') AS quoted,
        len(s.part_cols) AS key_count, t.tbl_id AS twin_id, t.location AS twin_location,
        t.schema_text AS twin_schema_text, t.kind = 'MANAGED' OR t.purging AS twin_owns
    FROM candidates s
    FULL JOIN (SELECT * FROM all_tables WHERE env = 'RIGHT' AND NOT remnant) t
        USING (db_name, tbl_name)
    WHERE s.plain IS NOT FALSE AND t.plain IS NOT FALSE
)
SELECT db_name, tbl_name,
    CASE WHEN tbl_id IS NULL THEN 'DROP' WHEN part_count > 500 THEN 'TOO_MANY_PARTITIONS'
        WHEN twin_id IS NULL THEN 'CREATE' ELSE 'RELOAD' END AS action,
    CASE WHEN action = 'DROP' THEN 'DROP TABLE IF EXISTS ' || tbl_name
        WHEN action IN ('CREATE', 'RELOAD')
        THEN format('FROM mig_shadow_{0} INSERT OVERWRITE TABLE {0}', tbl_name) || if(key_count = 0,
            ' SELECT *', format(' PARTITION ({0}) SELECT * DISTRIBUTE BY {0}', quoted))
        END AS statement,
    CASE WHEN action = 'CREATE' THEN moved_to WHEN action IN ('DROP', 'RELOAD') THEN twin_location
        END AS target_location,
    CASE WHEN action = 'DROP' AND twin_owns THEN 'DELETES_DATA'
        WHEN action = 'RELOAD' AND twin_location = location THEN 'OVERWRITES_SOURCE'
        WHEN action = 'RELOAD' AND twin_schema_text <> schema_text THEN 'SCHEMA_DIFFERS'
        END AS hazard
FROM paired LEFT JOIN mapped_tables USING (tbl_id)
WHERE db_name IN (SELECT db_name FROM meta_dbs WHERE env = 'LEFT')
