SELECT env, db_name, tbl_name, part_name, tbl_type,
    ts.location_uri AS table_location, ps.location_uri AS partition_location
FROM meta_partitions p JOIN meta_tbls t USING (tbl_id) JOIN meta_dbs USING (db_id)
JOIN meta_sds ts ON ts.sd_id = t.sd_id JOIN meta_sds ps ON ps.sd_id = p.sd_id
