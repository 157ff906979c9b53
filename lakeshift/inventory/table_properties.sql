SELECT env, db_name, tbl_name, prop_key, prop_value FROM printed JOIN props USING (tbl_id)
