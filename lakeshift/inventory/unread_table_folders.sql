WITH entries AS (
    SELECT location FROM all_tables WHERE native AND coalesce(len(part_cols), 0) = 0
    UNION SELECT location FROM all_partitions WHERE location IS NOT NULL
), listed AS (
    SELECT dir_path, count(*) AS file_count, sum(size_bytes)::BIGINT AS data_size,
        max(modified_at) AS last_modified
    FROM files GROUP BY dir_path
), spellings AS (
    SELECT dir_path, false AS unversioned, string_split(dir_path, '/') AS pieces FROM listed
    UNION ALL
    SELECT dir_path, true, string_split(regexp_replace(dir_path, '/_versions/[^/]+', '', 'g'), '/')
    FROM listed
), above AS (
    SELECT dir_path, unversioned, array_to_string(pieces[:depth], '/') AS folder,
        len([piece FOR piece IN pieces[depth + 1:] IF piece[1] IN ('_', '.')]) > 0 AS hidden
    FROM (SELECT *, unnest(range(1, len(pieces) + 1)) AS depth FROM spellings)
), innermost AS (
    SELECT dir_path, arg_max(folder, length(folder)) AS table_folder,
        arg_max(hidden, length(folder)) AS hidden
    FROM above
    WHERE NOT unversioned AND folder IN (
        SELECT regexp_replace(location, '/_versions/[^/]+', '', 'g') FROM all_tables WHERE native)
    GROUP BY dir_path
), replaced AS (
    SELECT dir_path FROM above
    WHERE unversioned AND NOT hidden AND folder IN (
        SELECT regexp_replace(location, '/_versions/[^/]+', '', 'g') FROM entries)
)
SELECT dir_path, table_folder,
    CASE WHEN dir_path IN (SELECT dir_path FROM replaced) THEN 'OTHER_VERSION'
        WHEN hidden THEN 'HIDDEN' ELSE 'UNREGISTERED' END AS reason,
    file_count, data_size, last_modified
FROM listed JOIN innermost USING (dir_path)
WHERE dir_path NOT IN (
    SELECT dir_path FROM above
    WHERE NOT unversioned AND NOT hidden AND folder IN (SELECT location FROM entries))
