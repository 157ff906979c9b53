SELECT db_name, tbl_name, 'ALTER TABLE ' || tbl_name || ' SET OWNER USER ' || owner_name
    AS statement,
    twin_owner AS target_owner,
    CASE WHEN twin_id IS NULL THEN 'NEW' WHEN twin_owner = owner_name THEN 'SAME'
        ELSE 'DIFFERENT' END
        AS state
FROM candidates WHERE native AND owner_name IS NOT NULL
