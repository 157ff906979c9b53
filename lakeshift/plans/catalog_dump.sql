WITH dumped AS (
    SELECT *, if(kind = 'ACID', list_position(lines, 'LOCATION'), NULL) AS cut_at
    FROM candidates WHERE native OR kind = 'VIEW'
)
SELECT db_name, tbl_name, 1::BIGINT AS seq, 'USE ' || db_name AS statement FROM dumped
UNION ALL
SELECT db_name, tbl_name, 2, array_to_string([
    CASE WHEN i = 1 AND native
            THEN 'CREATE ' || if(kind = 'EXTERNAL', 'EXTERNAL ', '') || 'TABLE `' || tbl_name
                || '`('
        WHEN i - cut_at IN (0, 1) THEN NULL ELSE l END FOR l, i IN lines], e'\n')
FROM dumped
UNION ALL
SELECT db_name, tbl_name, 2 + row_number() OVER (PARTITION BY tbl_id ORDER BY part_name),
    format('ALTER TABLE {} ADD IF NOT EXISTS PARTITION ({}) LOCATION ''{}''', tbl_name, spec,
        p.location)
FROM dumped JOIN all_partitions p USING (tbl_id) WHERE plain AND p.location IS NOT NULL
