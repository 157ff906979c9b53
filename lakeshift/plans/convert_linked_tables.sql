SELECT db_name, tbl_name,
    CASE WHEN NOT twin_native THEN 'MISSING' WHEN kind = 'ACID' THEN 'INELIGIBLE'
        WHEN is_partitioned THEN 'RECREATE' ELSE 'ALTER_LOCATION' END AS action,
    twin_native AND location = twin_location AS was_linked,
    CASE action WHEN 'RECREATE' THEN own.moved_to WHEN 'ALTER_LOCATION' THEN twin.moved_to END
        AS new_location,
    action = 'RECREATE' AND twin_purging AS unset_purge_first,
    (CASE action WHEN 'RECREATE' THEN kind = 'MANAGED'
        WHEN 'ALTER_LOCATION' THEN lower(twin_prop['migration.legacy_managed']) = 'true'
        END) IS TRUE AS sets_purge
FROM candidates JOIN mapped_tables own USING (tbl_id)
LEFT JOIN mapped_tables twin ON twin.tbl_id = twin_id
