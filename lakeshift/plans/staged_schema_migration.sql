WITH moving AS (
    SELECT tbl_id, db_name, tbl_name, location, moved_to, part_count
    FROM candidates JOIN mapped_tables USING (tbl_id)
    WHERE plain AND twin_id IS NULL
        AND tbl_id NOT IN (SELECT tbl_id FROM all_partitions WHERE location IS NULL)
), strays AS (
    SELECT tbl_id, db_name, tbl_name, part_name, part_id, p.location, m.moved_to
    FROM moving t JOIN all_partitions p USING (tbl_id)
    JOIN (SELECT DISTINCT location, moved_to FROM mapped) m ON m.location = p.location
    WHERE NOT ((p.location || '/') ^@ (t.location || '/')
        AND m.moved_to = t.moved_to || p.location[length(t.location) + 1:])
)
SELECT db_name, tbl_name, part_name, location AS source_dir,
    's3a://stage.example/working/run1/partitions/' || part_id AS staging_dir,
    moved_to AS final_dir, 1::BIGINT AS partitions_served
FROM strays
UNION ALL
SELECT db_name, tbl_name, NULL, location,
    format('s3a://stage.example/working/run1/{}.db/{}', db_name, tbl_name), moved_to,
    part_count - (SELECT count(*) FROM strays WHERE strays.tbl_id = moving.tbl_id)
FROM moving
