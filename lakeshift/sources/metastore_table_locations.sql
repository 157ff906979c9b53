SELECT env, db_name, tbl_name, tbl_type, s.location_uri AS table_location
FROM meta_tbls JOIN meta_dbs USING (db_id) JOIN meta_sds s USING (sd_id)
