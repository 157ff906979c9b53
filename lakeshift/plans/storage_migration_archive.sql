WITH facts AS (
    SELECT tbl_id, bool_or(new_path IS NULL) AS untranslatable, count(part_name) AS parts,
        count(*) FILTER (oddly_named) AS odd
    FROM aligned GROUP BY tbl_id
)
SELECT db_name, tbl_name,
    CASE WHEN (location || '/') ^@ ('ofs://vault' || home || '/') THEN 'ALREADY_THERE'
        WHEN string_split(path, '/')[-1] <> tbl_name THEN 'NAME_MISMATCH'
        WHEN untranslatable THEN 'UNTRANSLATABLE' ELSE 'READY' END AS status,
    if(status = 'READY', tbl_name || '_storage_migration', NULL) AS archive_name,
    if(status = 'READY', 'ofs://vault' || new_path, NULL) AS new_location,
    if(status = 'READY', parts, NULL) AS partitions_readded,
    if(status = 'READY', odd, NULL) AS odd_partitions
FROM aligned JOIN facts USING (tbl_id)
WHERE part_name IS NULL AND plain
    AND tbl_id NOT IN (SELECT tbl_id FROM props WHERE lower_key = 'migration.storage_migrated')
