SELECT run_id, env, db_name, is_cleanup,
    row_number() OVER (script ORDER BY tbl_name NULLS FIRST, seq, statement_id) AS script_pos,
    tbl_name, sql_text || if(is_remark, '', ';') AS script_text
FROM (SELECT *, is_cleanup AND trim(sql_text, e' \t\r\n') ^@ '--' AS is_remark
    FROM run_statements WHERE trim(sql_text, e' \t\r\n') <> '')
WINDOW script AS (PARTITION BY run_id, env, db_name, is_cleanup)
QUALIFY NOT bool_and(is_remark) OVER script
