SELECT run_id, db_name, count(*) AS table_count, count(remove_reason) AS skipped,
    count(*) FILTER (counted AND phase_state IN ('CALCULATED_SQL', 'PROCESSED')) AS successful,
    table_count - skipped - successful AS unsuccessful,
    count(*) FILTER (counted AND phase_state = 'ERROR') AS failed,
    coalesce(sum(tbl_stats.partition_count) FILTER (counted), 0)::BIGINT AS partition_total,
    coalesce(sum(tbl_stats.data_size) FILTER (counted), 0)::BIGINT AS byte_total,
    unsuccessful = 0 AS all_passed
FROM (SELECT *, remove_reason IS NULL AS counted FROM final_records) GROUP BY run_id, db_name
