SELECT run_id, db_name, phase_state, count(*) AS table_count, max(recorded_at) AS last_change
FROM final_records GROUP BY ALL
