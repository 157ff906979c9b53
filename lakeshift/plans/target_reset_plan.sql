WITH hazardous AS (
    SELECT DISTINCT o.db_name, o.tbl_id
    FROM all_tables o
    JOIN folders v ON v.location || '/' >= o.location || '/' AND v.location || '/' < o.location
        || '0'
    WHERE o.env = 'RIGHT' AND v.env = 'LEFT' AND (o.kind IN ('MANAGED', 'ACID') OR o.purging)
), holding AS (
    SELECT DISTINCT d.db_name, true AS holds
    FROM (SELECT db_name, unnest([location_uri, managed_uri]) AS uri FROM meta_dbs
        WHERE env = 'RIGHT') d, folders v
    WHERE v.env = 'LEFT' AND (v.location || '/')
        ^@ (nullif(nullif(rtrim(trim(d.uri, e' \t\r\n'), '/'), ''), 'NOT_SET') || '/')
)
SELECT db_name, count(tbl_id) AS hazardous_tables,
    count(holds) > 0 AS holds_source_data,
    if(hazardous_tables = 0 AND NOT holds_source_data,
        'DROP DATABASE IF EXISTS ' || db_name || ' CASCADE', NULL) AS statement
FROM (SELECT db_name FROM meta_dbs WHERE env = 'LEFT'
    INTERSECT SELECT db_name FROM meta_dbs WHERE env = 'RIGHT')
LEFT JOIN hazardous USING (db_name) LEFT JOIN holding USING (db_name) GROUP BY db_name
