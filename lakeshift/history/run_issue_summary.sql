WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, db_name, env, message) AS frequency
    FROM (SELECT run_id, db_name, tbl_name, unnest(issues, recursive := true) FROM final_records)
    WHERE severity IN ('ISSUE', 'ERROR') AND trim(message, e' \t\r\n') <> ''
)
SELECT run_id, db_name, env, count(*) FILTER (severity = 'ISSUE') AS issue_count,
    count(*) FILTER (severity = 'ERROR') AS error_count,
    count(DISTINCT tbl_name) FILTER (severity = 'ISSUE') AS tables_with_issues,
    count(DISTINCT tbl_name) FILTER (severity = 'ERROR') AS tables_with_errors,
    first(message ORDER BY frequency DESC, message) AS top_message
FROM listed GROUP BY ALL
