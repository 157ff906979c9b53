SELECT db_name, tbl_name, url AS source_url, path = url AS is_relative,
    'hdfs://newlake' || if(path ^@ '/', '', '/') || path AS target_url,
    regexp_replace(target_url, '/[^/]*$', '') AS target_folder
FROM (
    SELECT *,
        nullif(nullif(rtrim(trim(prop['avro.schema.url'], e' \t\r\n'), '/'), ''), 'NOT_SET') AS url,
        regexp_replace(url, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*', '') AS path
    FROM candidates)
WHERE url IS NOT NULL
