WITH job_files AS (
    SELECT DISTINCT db_name, target_dir, dir_path, file_name, size_bytes
    FROM planned_copies JOIN files_under ON folder = source_dir
)
SELECT db_name, target_dir, source_count, count(file_name) AS file_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS data_size,
    count(*) FILTER (size_bytes < 67108864) AS small_file_count, max(size_bytes) AS largest_file
FROM (SELECT db_name, target_dir, count(*) AS source_count FROM planned_copies GROUP BY ALL)
LEFT JOIN job_files USING (db_name, target_dir) GROUP BY ALL
