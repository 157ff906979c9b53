SELECT db_name, tbl_name, part_name, location AS old_location,
    'ofs://vault' || new_path AS new_location,
    concat('ALTER TABLE ', tbl_name, ' PARTITION (' || spec || ')', ' SET LOCATION "', new_location,
        '"')
        AS statement
FROM aligned
WHERE tbl_id NOT IN (SELECT tbl_id FROM props WHERE lower_key = 'migration.storage_migrated')
    AND tbl_id NOT IN (SELECT tbl_id FROM aligned WHERE new_path IS NULL OR outside_home
        OR oddly_named)
