SELECT env, db_name, tbl_name, owner_name, len(lines)::INT AS line_count,
    coalesce(array_to_string(lines, e'\n'), '') AS definition_text,
    count(part_id) AS partition_count, count(part_id) FILTER (location IS NULL) AS unset_partitions
FROM printed LEFT JOIN all_partitions USING (tbl_id)
GROUP BY env, db_name, tbl_name, owner_name, lines
