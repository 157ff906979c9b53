SELECT env, db_name, tbl_name, kind, location AS table_location, purging AS is_purging,
    len(part_cols) > 0 OR tbl_id IN (SELECT tbl_id FROM meta_partitions) AS is_partitioned,
    string_split(path, '/')[-1] = tbl_name AS name_matches_folder,
    (lower(prop['migration.converted']) = 'true') IS TRUE AS was_converted,
    (lower(prop['migration.legacy_managed']) = 'true') IS TRUE AS was_legacy_managed,
    prop['migration.storage_migrated'] AS storage_migrated_on
FROM all_tables LEFT JOIN mapped_tables USING (tbl_id)
