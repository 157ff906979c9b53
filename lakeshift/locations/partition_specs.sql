SELECT part_id, key_count::INT AS key_count, spec,
    regexp_matches(part_name, '(^|/)[^=/]*=__HIVE_DEFAULT_PARTITION__(/|$)') AS is_default,
    [split_part(x, '=', 1) FOR x IN string_split(part_name, '/')] = part_cols AS keys_match
FROM all_partitions JOIN all_tables USING (tbl_id)
