WITH listed AS (
    SELECT tbl_id, name, arg_min(type, place) AS type, min(place)::INT AS place
    FROM (SELECT *, row_number() OVER (PARTITION BY tbl_id ORDER BY line_no) AS place
        FROM table_columns)
    GROUP BY ALL
), pairs AS (
    SELECT db_name, tbl_name, tbl_id AS source_id, twin_id FROM source_tables
    WHERE native AND twin_native
)
SELECT db_name, tbl_name, name AS column_name,
    CASE WHEN r.place IS NULL THEN 'MISSING_ON_RIGHT' WHEN l.place IS NULL THEN 'EXTRA_ON_RIGHT'
        WHEN l.type <> r.type THEN 'TYPE_CHANGED' WHEN l.place <> r.place THEN 'MOVED' END
            AS change,
    l.type AS left_type, r.type AS right_type, l.place AS left_position, r.place AS right_position
FROM (FROM pairs JOIN listed ON tbl_id = source_id) l
FULL JOIN (FROM pairs JOIN listed ON tbl_id = twin_id) r USING (db_name, tbl_name, name)
WHERE change IS NOT NULL
