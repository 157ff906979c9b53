WITH placed AS (
    SELECT f.*, CASE WHEN f.location IS NULL THEN 'UNKNOWN'
            WHEN f.location = table_location || '/' || part_name THEN 'STANDARD'
            WHEN in_table THEN 'INSIDE' ELSE 'OUTSIDE' END AS placement
    FROM folders f JOIN candidates c USING (tbl_id)
    WHERE c.plain AND twin_id IS NULL AND part_name IS NOT NULL
), judged AS (
    SELECT tbl_id, if(bool_or(placement = 'UNKNOWN'), 'ERROR', 'CALCULATED_SQL') AS phase,
        count(*) FILTER (placement IN ('INSIDE', 'OUTSIDE')) AS odd_partitions
    FROM placed GROUP BY tbl_id
)
SELECT db_name, tbl_name, part_name, location AS partition_location, placement, phase,
    if(phase = 'ERROR', NULL, format('PARTITION ({}) LOCATION ''{}''', spec, location)) AS clause,
    odd_partitions
FROM placed JOIN judged USING (tbl_id)
