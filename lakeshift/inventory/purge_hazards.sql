SELECT o.env, o.db_name, o.tbl_name, o.location AS table_location,
    count(DISTINCT v.tbl_id) AS victim_count,
    count(DISTINCT v.tbl_id) FILTER (v.env <> o.env) AS other_side_victims,
    min(v.env || ':' || v.db_name || '.' || v.tbl_name) AS first_victim
FROM all_tables o
-- "0" is the character after the slash, so this range holds exactly what lies under the owner.
JOIN folders v ON v.location || '/' >= o.location || '/' AND v.location || '/' < o.location || '0'
WHERE (o.kind IN ('MANAGED', 'ACID') OR o.purging) AND v.tbl_id <> o.tbl_id
GROUP BY ALL
