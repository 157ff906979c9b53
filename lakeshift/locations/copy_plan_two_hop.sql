WITH moving AS (
    SELECT *, 's3a://stage.example/working/run1/' || db_name || '.db/' || tbl_name AS staged
    FROM candidates JOIN mapped_tables USING (tbl_id) WHERE plain AND twin_id IS NULL
), hops AS (
    SELECT *, regexp_replace(final_dir, '(://.*)/[^/]*$', '\1') AS target_dir
    FROM (SELECT db_name, tbl_name, 'LEFT' AS env, location AS source_dir, staged AS final_dir
        FROM moving UNION ALL SELECT db_name, tbl_name, 'RIGHT', staged, moved_to FROM moving)
)
SELECT *, dense_rank() OVER (PARTITION BY db_name, env ORDER BY target_dir) AS job_no,
    count(DISTINCT source_dir) OVER (PARTITION BY db_name, env, target_dir) AS job_sources
FROM hops
