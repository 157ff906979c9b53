SELECT * EXCLUDE (final_dir), dense_rank() OVER (PARTITION BY db_name ORDER BY target_dir) AS job_no,
    final_dir
FROM planned_copies
