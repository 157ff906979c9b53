SELECT db_name, tbl_name,
    coalesce(by_name, if(plain, NULL, kind)) AS default_reason,
    coalesce(by_name, if(plain, 'NOT_ACID', nullif(kind, 'ACID'))) AS acid_only_reason,
    coalesce(by_name, if(kind = 'VIEW', NULL, 'NOT_VIEW')) AS views_only_reason
FROM (
    SELECT *, CASE WHEN NOT regexp_matches(db_name, '_(raw|stage|mart|ods|hist)_|lake')
        THEN 'DATABASE'
        WHEN remnant THEN 'REMNANT' WHEN regexp_full_match(tbl_name, 'tmp_.*|.*_bak')
            THEN 'EXCLUDED'
        WHEN kind = 'OTHER' THEN 'UNREADABLE' END AS by_name
    FROM source_tables)
