SELECT db_name, tbl_name, count(run_id) AS attempts,
    count(*) FILTER (phase_state = 'ERROR') AS errors,
    last(run_id ORDER BY recorded_at, record_id) AS last_run_id,
    last(phase_state ORDER BY recorded_at, record_id) AS last_phase,
    CASE WHEN last_phase IN ('PROCESSED', 'RETRY_SKIPPED_PAST_SUCCESS') THEN 'DONE'
        WHEN last_phase IN ('APPLYING_SQL', 'ERROR') THEN 'CLEAN_AND_RETRY' ELSE 'RUN' END
            AS next_action
FROM candidates LEFT JOIN (FROM final_records WHERE remove_reason IS NULL) USING (db_name, tbl_name)
WHERE native GROUP BY db_name, tbl_name
