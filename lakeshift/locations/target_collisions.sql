SELECT moved_to AS new_location, count(DISTINCT location) AS source_count,
    min(location) AS first_source, max(location) AS last_source,
        count(DISTINCT tbl_id) AS table_count
FROM mapped WHERE candidate AND plain GROUP BY moved_to HAVING source_count > 1
