SELECT db_name, tbl_name, part_name, 'dr_' || db_name AS target_db, prefix AS matched_prefix,
    CASE WHEN location IS NULL THEN 'UNKNOWN' WHEN own_path IS NULL THEN 'RELATIVE'
        ELSE 'MAPPED' END
        AS rule,
    'hdfs://newlake' || coalesce(own_path, array_to_string(
        [if(s IN (db_name, db_name || '.db'), 'dr_' || s, s) FOR s IN string_split(path, '/')],
            '/'))
        AS new_location
FROM mapped WHERE candidate
