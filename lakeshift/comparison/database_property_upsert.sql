WITH texts AS (
    SELECT env, db_name, string_split(trim(params_text, e' \t\r\n')[2:-2], ',') AS pieces
    FROM meta_dbs WHERE trim(params_text, e' \t\r\n') LIKE '{%}'
        AND db_name IN (SELECT db_name FROM meta_dbs WHERE env = 'LEFT')
), halves AS (
    SELECT env, db_name, place, [trim(trim(h, e' \t\r\n'), '''"') FOR h IN string_split(piece, '=')]
        AS half
    FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM texts)
), parameters AS (
    SELECT env, db_name, half[1] AS prop_key, arg_max(half[2], place) AS value
    FROM halves WHERE len(half) = 2 AND half[1] <> '' AND half[2] <> '' GROUP BY ALL
), carried AS (
    FROM parameters WHERE env = 'LEFT' AND NOT prop_key ^@ 'repl.' AND prop_key NOT IN (
        'LOCATION', 'MANAGEDLOCATION', 'COMMENT', 'DB_NAME', 'OWNER_NAME', 'OWNER_TYPE')
)
SELECT db_name, prop_key,
    CASE WHEN l.value IS NULL THEN 'KEEP' WHEN r.value IS NULL THEN 'INSERT'
        WHEN l.value = r.value THEN 'SAME' ELSE 'UPDATE' END AS change,
    r.value AS old_value, coalesce(l.value, r.value) AS new_value
FROM carried l FULL JOIN (FROM parameters WHERE env = 'RIGHT') r USING (db_name, prop_key)
