WITH pairs AS (
    SELECT tbl_id, db_name, tbl_name, location, twin_location FROM source_tables
    WHERE native AND twin_native AND location <> twin_location
), relative AS (
    SELECT folder, dir_path[length(folder) + 1:] AS subfolder, file_name, size_bytes,
        crc FROM files_under
), compared AS (
    SELECT tbl_id, l.size_bytes,
        CASE WHEN r.folder IS NULL THEN 'missing' WHEN l.folder IS NULL THEN 'extra'
            WHEN l.size_bytes <> r.size_bytes THEN 'size' WHEN l.crc <> r.crc THEN 'crc'
            ELSE 'matched' END AS outcome
    FROM (FROM pairs JOIN relative ON folder = location) l
    FULL JOIN (FROM pairs JOIN relative ON folder = twin_location) r
        USING (tbl_id, subfolder, file_name)
)
SELECT db_name, tbl_name, count(*) FILTER (outcome = 'matched') AS matched,
    count(*) FILTER (outcome = 'missing') AS missing, count(*) FILTER (outcome = 'extra') AS extra,
    count(*) FILTER (outcome = 'size') AS size_differs,
        count(*) FILTER (outcome = 'crc') AS crc_differs,
    coalesce(sum(size_bytes) FILTER (outcome <> 'matched'), 0)::BIGINT AS bytes_to_copy,
    missing + size_differs + crc_differs = 0 AS complete
FROM pairs LEFT JOIN compared USING (tbl_id) GROUP BY db_name, tbl_name
