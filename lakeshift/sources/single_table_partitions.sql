SELECT part_name, coalesce(location, 'NOT_SET') AS partition_location
FROM all_partitions JOIN printed USING (tbl_id)
WHERE env = 'LEFT' AND db_name = 'core_lake' AND tbl_name = 'gate_events'
