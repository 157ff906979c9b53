SELECT dir_path, count(*) AS file_count, sum(size_bytes)::BIGINT AS data_size,
    max(modified_at) AS last_modified
FROM files
WHERE dir_path NOT IN (SELECT dir_path FROM files_under WHERE folder IN (
    SELECT location FROM all_tables WHERE native UNION SELECT location FROM all_partitions))
GROUP BY dir_path
