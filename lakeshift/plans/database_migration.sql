WITH steps AS (
    SELECT db_name, unnest([1, 2, 3, 4]) AS place,
        unnest(['CREATE', 'LOCATION', 'MANAGEDLOCATION', 'OWNER']) AS step,
        unnest([
            if(r.db_id IS NULL, 'CREATE DATABASE IF NOT EXISTS ' || db_name || if(
                trim(l.db_comment, e' \t\r\n') <> '', e'\nCOMMENT "' || l.db_comment || '"', ''),
                    NULL),
            'ALTER DATABASE ' || db_name || ' SET LOCATION "' || nullif(
                'hdfs://newlake' || external_home, rtrim(trim(r.location_uri, e' \t\r\n'), '/'))
                    || '"',
            'ALTER DATABASE ' || db_name || ' SET MANAGEDLOCATION "' || nullif(
                'hdfs://newlake' || managed_home, rtrim(trim(r.managed_uri, e' \t\r\n'), '/'))
                    || '"',
            if(l.owner_type = 'USER',
                'ALTER DATABASE ' || db_name || ' SET OWNER USER ' || l.owner_name, NULL)])
                    AS statement
    FROM homes JOIN (FROM meta_dbs WHERE env = 'LEFT') l USING (db_name)
    LEFT JOIN (FROM meta_dbs WHERE env = 'RIGHT') r USING (db_name)
)
SELECT db_name, step, (row_number() OVER (PARTITION BY db_name ORDER BY place))::INT AS seq,
    statement
FROM steps WHERE statement IS NOT NULL
