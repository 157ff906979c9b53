WITH placed AS (
    SELECT *, 'hdfs://newlake'
        || coalesce(external_path, concat_ws('/', external_home, tbl_name, part_name)) AS final_dir
    FROM mapped JOIN homes USING (db_name) WHERE candidate AND plain AND location IS NOT NULL
), targets AS (
    SELECT final_dir, count(DISTINCT location) > 1 AS shares_target FROM placed GROUP BY final_dir
)
SELECT f.db_name, f.tbl_name, f.part_name, f.location AS source_dir, f.final_dir, shares_target
FROM placed f JOIN targets USING (final_dir)
JOIN placed t ON t.tbl_id = f.tbl_id AND t.part_name IS NULL
WHERE f.location <> f.final_dir AND (f.part_name IS NULL OR NOT f.in_table
    OR f.final_dir <> t.final_dir || f.location[length(t.location) + 1:])
