SELECT db_name, tbl_name,
    array_to_string(['CREATE EXTERNAL TABLE `' || tbl_name || '`('] || [l FOR l, i IN head IF i > 1
        AND (i - location_at IN (0, 1)) IS NOT TRUE AND NOT (removed AND i BETWEEN first AND last)],
        e'\n') AS head_text,
    removed AS buckets_removed,
    array_to_string(list_sort(list_distinct(
        [k FOR k IN map_keys(prop) IF NOT list_contains(['transactional',
            'transactional_properties',
            'bucketing_version', 'column_stats_accurate', 'numfiles', 'numrows', 'rawdatasize',
            'totalsize', 'discover.partitions', 'transient_lastddltime', 'external',
            'last_modified_by', 'last_modified_time'], k)]
        || ['downgraded_from_acid', 'external.table.purge', 'migration.metadata_stage',
            if(len(part_cols) > 0, 'discover.partitions', NULL)])), ',') AS prop_keys
FROM (
    SELECT *, list_position(head, 'LOCATION') AS location_at,
        list_position(head, 'CLUSTERED BY (') AS first, list_position(head, bucket_line) AS last,
        (buckets <= 2 AND first < last) IS TRUE AS removed
    FROM candidates WHERE kind = 'ACID')
