WITH parts AS (
    SELECT sd_id, nullif(nullif(rtrim(trim(location_uri, e' \t\r\n'), '/'), ''), 'NOT_SET')
        AS location,
        regexp_extract(location, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*') AS namespace,
        location[length(namespace) + 1:] AS path,
        [s FOR s IN string_split(path, '/') IF s <> ''] AS segments,
        regexp_replace(path, '/?[^/]*$', '') AS parent
    FROM meta_sds
)
SELECT sd_id, nullif(namespace, '') AS namespace_uri,
    namespace_uri[:strpos(namespace, '://') + 2] AS protocol, path AS rel_path,
    segments[1] AS first_dir, segments[-1] AS last_dir, namespace || parent AS parent_uri,
    namespace || regexp_replace(parent, '/?[^/]*$', '') AS grandparent_uri,
    'hdfs://newlake' || if(path ^@ '/', '', '/') || path AS moved_uri,
    left(location, -length(last_dir)) || 'mig_transfer_' || last_dir AS prefixed_uri
FROM parts
