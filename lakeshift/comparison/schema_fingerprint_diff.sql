SELECT db_name, tbl_name, sha1(l.schema_text) AS left_fingerprint,
    sha1(r.schema_text) AS right_fingerprint,
    CASE WHEN r.tbl_id IS NULL THEN 'LEFT_ONLY' WHEN l.tbl_id IS NULL THEN 'RIGHT_ONLY'
        WHEN l.schema_text IS NULL OR r.schema_text IS NULL THEN 'UNKNOWN'
        WHEN l.schema_text = r.schema_text THEN 'EQUAL' ELSE 'DIFFERENT' END AS state
FROM (FROM all_tables WHERE env = 'LEFT') l
FULL JOIN (FROM all_tables WHERE env = 'RIGHT') r USING (db_name, tbl_name)
