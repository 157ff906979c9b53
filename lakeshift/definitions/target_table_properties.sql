WITH added AS (
    SELECT tbl_id, 'migration.metadata_stage' AS prop_key, '2025-01-01 00:00:00' AS prop_value
    FROM candidates
    UNION ALL SELECT tbl_id, 'discover.partitions', 'true' FROM candidates WHERE len(part_cols) > 0
    UNION ALL SELECT tbl_id,
        unnest(['migration.legacy_managed', 'migration.converted', 'external.table.purge']), 'true'
    FROM candidates WHERE kind = 'MANAGED'
)
SELECT db_name, tbl_name, prop_key, prop_value, true AS was_set
FROM candidates JOIN added USING (tbl_id) WHERE plain
UNION ALL
SELECT db_name, tbl_name, p.prop_key, p.prop_value, false
FROM candidates JOIN props p USING (tbl_id)
ANTI JOIN added a ON a.tbl_id = p.tbl_id AND a.prop_key = lower_key
WHERE plain AND lower_key NOT IN ('column_stats_accurate', 'numfiles', 'numrows', 'rawdatasize',
        'totalsize', 'discover.partitions', 'transient_lastddltime', 'external', 'last_modified_by',
        'last_modified_time', 'external.table.purge')
    AND NOT (kind = 'MANAGED'
        AND lower_key IN ('transactional', 'transactional_properties', 'bucketing_version'))
