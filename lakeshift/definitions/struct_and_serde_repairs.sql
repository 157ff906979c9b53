SELECT db_name, tbl_name, line_no::INT AS line_no, 'STRUCT_ESCAPE' AS repair,
    regexp_replace(line, '([<,])([^<,:`]+):', '\1`\2`:', 'g') AS new_line
FROM source_tables JOIN table_columns USING (tbl_id)
WHERE native AND NOT is_partition AND len(string_split(line, ' ')) = 2 AND line ILIKE '%struct%'
    AND new_line <> line
UNION ALL
SELECT db_name, tbl_name, list_position(lines, 'ROW FORMAT SERDE') + 1 AS line_no, 'LEGACY_SERDE',
    replace(lines[line_no], '.contrib.', '.')
FROM source_tables
WHERE native AND regexp_full_match(serde,
    'org\.apache\.hadoop\.hive\.contrib\.serde2\.(Regex|MultiDelimit|TypedBytes)SerDe')
