WITH available AS (
    SELECT DISTINCT db_name AS read_db, tbl_name AS read_tbl, true AS is_there
    FROM all_tables WHERE env = 'RIGHT' OR kind = 'VIEW' AND NOT remnant
), counts AS (
    SELECT tbl_id, count(*) AS names, count(is_there) AS found
    FROM view_reads LEFT JOIN available USING (read_db, read_tbl) GROUP BY tbl_id
)
SELECT db_name, tbl_name,
    CASE WHEN twin_id IS NULL THEN 'CREATE' WHEN twin_kind = 'VIEW' THEN 'REPLACE' ELSE 'LEAVE' END
        AS action,
    if(action = 'LEAVE', 'ERROR', 'CALCULATED_SQL') AS phase,
    if(action = 'REPLACE', 'DROP VIEW IF EXISTS ' || tbl_name, NULL) AS drop_statement,
    if(action = 'LEAVE', NULL, array_to_string(lines, e'\n')) AS create_statement,
    coalesce(names, 0) AS reference_count, coalesce(names - found, 0) AS missing_on_target
FROM candidates LEFT JOIN counts USING (tbl_id) WHERE kind = 'VIEW'
