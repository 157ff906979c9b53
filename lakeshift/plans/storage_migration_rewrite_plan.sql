SELECT c.db_name, c.tbl_name,
    CASE WHEN prop['migration.storage_migrated'] IS NOT NULL THEN 'FLAGGED'
        WHEN (c.location || '/') ^@ ('ofs://vault' || home || '/') THEN 'ALREADY_THERE'
        WHEN part_count > 500 THEN 'TOO_MANY_PARTITIONS' ELSE 'READY' END AS status,
    prop['migration.storage_migrated'] AS migrated_on,
    if(status = 'READY', prop['translated_to_external'] IS NOT NULL, NULL) AS unset_translated,
    if(status = 'READY', format('ALTER TABLE {0} RENAME TO {0}_storage_migration', c.tbl_name),
        NULL)
        AS rename_statement,
    if(status = 'READY' AND c.kind <> 'ACID', 'ofs://vault' || new_path, NULL) AS new_location
FROM candidates c JOIN aligned USING (tbl_id) WHERE part_name IS NULL
