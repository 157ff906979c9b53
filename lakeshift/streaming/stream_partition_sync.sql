SELECT db_name, tbl_name, part_name, if(env = 'RIGHT', 'EXISTING', 'ADDED') AS origin,
    if(env = 'RIGHT', location, moved_to) AS target_location
FROM mapped SEMI JOIN (FROM candidates WHERE plain AND twin_native) USING (db_name, tbl_name)
WHERE part_name IS NOT NULL AND (env = 'RIGHT' OR location IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY db_name, tbl_name, part_name ORDER BY env DESC) = 1
