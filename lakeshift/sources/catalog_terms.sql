-- The terms that the jobs' SQL statements share, as common table expressions for DuckDB.
WITH
-- Every table whose database exists, with its trimmed lines.
printed AS (
    SELECT t.tbl_id, t.sd_id, d.env, d.db_name, t.tbl_name, t.tbl_type, t.owner_name,
        [trim(l, e' \t\r\n') FOR l IN coalesce(t.ddl_lines, []) IF l IS NOT NULL] AS lines
    FROM meta_tbls t JOIN meta_dbs d USING (db_id)
),
numbered_lines AS (
    SELECT tbl_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
        list_position(lines, 'TBLPROPERTIES (') AS properties_at,
        list_position(lines, 'PARTITIONED BY (') AS partitioned_at,
        list_position(lines, 'WITH SERDEPROPERTIES (') AS serde_properties_at
    FROM printed
),
props AS (
    SELECT tbl_id, line[2:strpos(line, '''=''') - 1] AS prop_key, lower(prop_key) AS lower_key,
        rtrim(line, ',)')[strpos(line, '''=''') + 3:-2] AS prop_value
    FROM numbered_lines
    WHERE line_no > properties_at AND regexp_full_match(line, '(?s)''.*''=''.*''[,)]?')
    QUALIFY row_number() OVER (PARTITION BY tbl_id, lower_key ORDER BY line_no) = 1
),
column_runs AS (
    SELECT *, regexp_matches(line, '^`[^`]+` ') AND line_no > 1 AS is_column,
        max(line_no) FILTER (NOT is_column) OVER (PARTITION BY tbl_id ORDER BY line_no) AS run_after
    FROM numbered_lines
),
table_columns AS (
    SELECT tbl_id, line_no, line, run_after > 1 AS is_partition, split_part(line, '`', 2) AS name,
        if(contains(line, ' COMMENT '''), split_part(line, ' COMMENT ''', 1), line[:-2])
            [length(name) + 4:] AS type
    FROM column_runs WHERE is_column AND run_after IN (1, partitioned_at)
),
serde_paths AS (
    SELECT tbl_id, min(line_no) AS path_at, arg_min(line, line_no) AS path_line
    FROM numbered_lines
    WHERE line ^@ '''path''=' AND line_no > serde_properties_at
        AND (properties_at IS NULL OR line_no < properties_at)
    GROUP BY tbl_id
),
clauses AS (
    SELECT printed.*, coalesce(prop, MAP {}) AS prop, coalesce(part_cols, []) AS part_cols,
        lines[:coalesce(list_position(lines, 'TBLPROPERTIES (') - 1, len(lines))] AS head,
        nullif(nullif(rtrim(trim(replace(lines[list_position(lines, 'LOCATION') + 1], '''', ''),
            e' \t\r\n'), '/'), ''), 'NOT_SET') AS location,
        replace(lines[list_position(lines, 'ROW FORMAT SERDE') + 1], '''', '') AS serde,
        replace(lines[list_position(lines, 'STORED AS INPUTFORMAT') + 1], '''', '') AS reader,
        replace(lines[list_position(lines, 'OUTPUTFORMAT') + 1], '''', '') AS writer,
        replace(lines[list_position(lines, 'STORED BY') + 1], '''', '') AS handler,
        [l FOR l IN lines IF regexp_full_match(l, 'INTO \d+ BUCKETS')][1] AS bucket_line
    FROM printed
    LEFT JOIN (SELECT tbl_id, map_from_entries(list((lower_key, prop_value))) AS prop
        FROM props GROUP BY tbl_id) USING (tbl_id)
    LEFT JOIN (SELECT tbl_id, list(name ORDER BY line_no) AS part_cols
        FROM table_columns WHERE is_partition GROUP BY tbl_id) USING (tbl_id)
),
all_tables AS (
    SELECT *,
        CASE WHEN lines[1] ^@ 'CREATE VIEW' THEN 'VIEW'
            WHEN lines[1] ^@ 'CREATE EXTERNAL TABLE'
                THEN if(location IS NULL, 'NON_NATIVE', 'EXTERNAL')
            WHEN lines[1] ^@ 'CREATE TABLE' THEN if(location IS NULL, 'NON_NATIVE',
                if(lower(prop['transactional']) = 'true', 'ACID', 'MANAGED'))
            ELSE 'OTHER' END AS kind,
        kind IN ('EXTERNAL', 'MANAGED') AS plain,
        kind IN ('EXTERNAL', 'MANAGED', 'ACID') AS native,
        if(kind = 'EXTERNAL', 'EXTERNAL_TABLE', 'MANAGED_TABLE') AS own_type,
        (kind = 'EXTERNAL' AND lower(prop['external.table.purge']) = 'true') IS TRUE AS purging,
        tbl_name ^@ 'mig_transfer_' OR tbl_name ^@ 'mig_shadow_'
            OR suffix(tbl_name, '_storage_migration') AS remnant,
        coalesce(split_part(bucket_line, ' ', 2)::INT, 0) AS buckets,
        if(len(lines) = 0, NULL, coalesce(array_to_string(
            head[2:coalesce(list_position(head, 'LOCATION') - 1, len(head))], ''), ''))
                AS schema_text,
        CASE WHEN serde LIKE '%OrcSerde' AND reader LIKE '%OrcInputFormat' THEN 'ORC'
            WHEN serde LIKE '%parquet.serde.ParquetHiveSerDe'
                AND reader LIKE '%MapredParquetInputFormat' THEN 'PARQUET'
            WHEN serde LIKE '%AvroSerDe' AND reader LIKE '%AvroContainerInputFormat' THEN 'AVRO'
            WHEN serde LIKE '%LazySimpleSerDe' AND reader LIKE '%TextInputFormat' THEN 'TEXTFILE'
            WHEN serde LIKE '%LazySimpleSerDe'
                AND reader LIKE '%SequenceFileInputFormat' THEN 'SEQUENCEFILE'
            WHEN serde LIKE '%JsonSerDe' AND reader LIKE '%TextInputFormat' THEN 'JSONFILE'
            WHEN serde LIKE '%LazyBinaryColumnarSerDe' AND reader LIKE '%RCFileInputFormat'
                THEN 'RCFILE'
            ELSE 'UNKNOWN' END AS file_format,
        CASE WHEN serde LIKE '%OrcSerde' THEN 'ORC'
            WHEN serde LIKE '%ParquetHiveSerDe' THEN 'PARQUET'
            WHEN serde LIKE '%AvroSerDe' THEN 'AVRO' WHEN serde LIKE '%JsonSerDe' THEN 'JSON'
            WHEN serde LIKE '%OpenCSVSerde' THEN 'TEXT'
            WHEN serde LIKE '%LazySimpleSerDe' OR serde LIKE '%LazyBinaryColumnarSerDe' THEN
                CASE WHEN reader LIKE '%TextInputFormat' THEN 'TEXT'
                    WHEN reader LIKE '%SequenceFileInputFormat' THEN 'SEQUENCE_FILE'
                        ELSE 'BINARY' END
            ELSE 'UNKNOWN' END AS serde_type,
        if(serde_type IN ('TEXT', 'UNKNOWN'), 268435456, 134217728)::BIGINT AS target_file_bytes
    FROM clauses
),
-- The source's tables, each with its twin on the target, if any.
source_tables AS (
    SELECT s.*, t.tbl_id AS twin_id, t.kind AS twin_kind, t.native IS TRUE AS twin_native,
        t.location AS twin_location, t.purging AS twin_purging, t.schema_text AS twin_schema_text,
        t.owner_name AS twin_owner, t.prop AS twin_prop,
        (SELECT count(*) FROM meta_partitions p WHERE p.tbl_id = s.tbl_id) AS part_count
    FROM all_tables s
    LEFT JOIN all_tables t ON t.env = 'RIGHT' AND t.db_name = s.db_name AND t.tbl_name = s.tbl_name
    WHERE s.env = 'LEFT'
),
candidates AS (
    SELECT *, part_count > 0 OR len(part_cols) > 0 AS is_partitioned
    FROM source_tables WHERE NOT remnant
),
all_partitions AS (
    SELECT p.part_id, p.tbl_id, p.part_name, len(string_split(p.part_name, '/')) AS key_count,
        nullif(nullif(rtrim(trim(s.location_uri, e' \t\r\n'), '/'), ''), 'NOT_SET') AS location,
        array_to_string(['`' || split_part(x, '=', 1) || '`='''
            || x[length(split_part(x, '=', 1)) + 2:]
            || '''' FOR x IN string_split(p.part_name, '/')], ',') AS spec
    FROM meta_partitions p SEMI JOIN printed USING (tbl_id) LEFT JOIN meta_sds s USING (sd_id)
),
-- The folder of every native table and of each of its partitions, taken apart.
folders AS (
    SELECT t.tbl_id, t.env, t.db_name, t.tbl_name, t.kind, t.plain, t.own_type,
        t.env = 'LEFT' AND NOT t.remnant AS candidate, t.location AS table_location,
        f.part_name, f.spec, f.key_count, f.location,
        regexp_extract(f.location, '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*') AS namespace,
        f.location[length(namespace) + 1:] AS path,
        f.location = t.location OR f.location ^@ (t.location || '/') AS in_table
    FROM all_tables t
    JOIN (SELECT tbl_id, NULL AS part_name, NULL AS spec, 0 AS key_count, location FROM all_tables
        UNION ALL SELECT tbl_id, part_name, spec, key_count, location FROM all_partitions) f
        USING (tbl_id)
    WHERE t.native
),
longest_prefixes AS (
    SELECT path, arg_max(source_prefix, length(source_prefix)) AS prefix
    FROM (SELECT DISTINCT path FROM folders), location_map
    WHERE (path || '/') ^@ (source_prefix || '/')
    GROUP BY path
),
-- The folders with their path as mapped for an external table, and for the table's own type.
mapped AS (
    SELECT f.*, l.prefix,
        e.target_prefix || f.path[length(l.prefix) + 1:] AS external_path,
        o.target_prefix || f.path[length(l.prefix) + 1:] AS own_path,
        'hdfs://newlake' || coalesce(external_path, f.path) AS moved_to
    FROM folders f LEFT JOIN longest_prefixes l USING (path)
    LEFT JOIN location_map e ON e.source_prefix = l.prefix AND e.table_type = 'EXTERNAL_TABLE'
    LEFT JOIN location_map o ON o.source_prefix = l.prefix AND o.table_type = f.own_type
),
mapped_tables AS (
    SELECT tbl_id, namespace, path, own_path, moved_to FROM mapped WHERE part_name IS NULL
),
read_plans AS (
    SELECT db_name, [trim(d, e' \t\r\n') FOR d IN [external_dir, managed_dir]] AS typed,
        [if(rtrim(d, '/') ^@ '/', '', '/') || rtrim(d, '/') FOR d IN typed] AS absolute,
        [if(suffix(d, '/' || db_name || '.db'), left(d, -length(db_name) - 4), d)
            FOR d IN absolute] AS dirs
    FROM warehouse_plans
),
homes AS (
    SELECT d.db_name,
        CASE WHEN p.db_name IS NULL THEN 'NO_PLAN'
            WHEN coalesce(typed[1], '') = '' OR coalesce(typed[2], '') = '' THEN 'BLANK_DIRECTORY'
            WHEN dirs[1] = dirs[2] THEN 'SAME_DIRECTORY' END AS plan_problem,
        if(plan_problem IS NULL, dirs[1], '/warehouse/tablespace/external/hive') AS external_dir,
        if(plan_problem IS NULL, dirs[2], '/warehouse/tablespace/managed/hive') AS managed_dir,
        [coalesce(nullif(string_split(regexp_replace(nullif(rtrim(trim(u, e' \t\r\n'), '/'),
            'NOT_SET'),
            '^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*', ''), '/')[-1], ''), d.db_name || '.db')
            FOR u IN [location_uri, managed_uri]] AS folder_names,
        external_dir || '/' || folder_names[1] AS external_home,
        managed_dir || '/' || folder_names[2] AS managed_home
    FROM meta_dbs d LEFT JOIN read_plans p USING (db_name) WHERE d.env = 'LEFT'
),
-- The candidates' folders with the path that they get below their database's home.
aligned AS (
    SELECT m.*, if(kind = 'EXTERNAL', external_home, managed_home) AS home,
        CASE WHEN location IS NULL THEN 'UNKNOWN' WHEN own_path IS NOT NULL THEN 'MAPPED'
            WHEN NOT in_table THEN 'UNMAPPABLE' ELSE 'ALIGNED' END AS rule,
        if(rule = 'ALIGNED', concat_ws('/', home, tbl_name, part_name), own_path) AS new_path,
        NOT (new_path = home OR new_path ^@ (home || '/')) AS outside_home,
        NOT suffix(location, '/' || tbl_name || '/' || part_name) AS oddly_named
    FROM mapped m JOIN homes USING (db_name) WHERE candidate
),
base_folders AS (
    SELECT db_name, own_type, tbl_name, part_name, namespace, string_split(path, '/') AS pieces,
        coalesce(array_to_string(pieces[:greatest(len(pieces) - key_count - 1, 0)], '/'), '')
            AS base
    FROM folders WHERE env = 'LEFT' AND (part_name IS NULL OR NOT in_table)
),
-- The folders that a copy plan accepts: the table folder each is traced to, and that one's parents.
copy_items AS (
    SELECT db_name, string_split(path, '/') AS old, string_split(moved_to[15:], '/') AS new,
        concat(namespace, array_to_string(old[:greatest(len(old) - key_count, 0)], '/'))
            AS source_dir,
        concat(namespace, array_to_string(old[:greatest(len(old) - key_count - 1, 0)], '/'))
            AS source_parent,
        concat('hdfs://newlake', array_to_string(new[:greatest(len(new) - key_count - 1, 0)], '/'))
            AS target,
        concat('hdfs://newlake', array_to_string(new[:greatest(len(new) - key_count, 0)], '/'))
            AS final
    FROM mapped
    WHERE candidate AND plain AND (part_name IS NULL
        OR suffix(location, '/' || part_name) AND (in_table OR external_path IS NOT NULL))
),
planned_copies AS (
    SELECT db_name, source_dir, min(target) AS target_dir, count(DISTINCT target) AS target_count,
        min([target, final])[2] AS final_dir
    FROM copy_items GROUP BY ALL
),
files AS (
    SELECT DISTINCT * FROM storage_files
),
-- Every file once for each folder that it is under.
files_under AS (
    SELECT files.*, folder
    FROM files JOIN (
        SELECT dir_path, unnest([dir_path[:i - 1] FOR i IN range(1, length(dir_path) + 2)
            IF (dir_path || '/')[i] = '/']) AS folder
        FROM (SELECT DISTINCT dir_path FROM storage_files)) USING (dir_path)
),
table_sizes AS (
    SELECT tbl_id, regexp_matches(location, '^(hdfs|ofs|s3|s3a|s3n|wasb|adls|gf|viewfs)://')
        AS measured,
        count(DISTINCT dir_path) AS dirs, count(file_name) AS files,
        coalesce(sum(size_bytes), 0)::BIGINT AS bytes
    FROM all_tables LEFT JOIN files_under ON folder = location WHERE native GROUP BY ALL
),
view_reads AS (
    SELECT DISTINCT tbl_id, db_name, split_part(found, '`', 2) AS read_db,
        split_part(found, '`', 4) AS read_tbl
    FROM (SELECT tbl_id, db_name, unnest(regexp_extract_all(array_to_string(lines, e'\n'),
            '(?i)\b(from|join)\s+`[^`]+`\.`[^`]+`')) AS found
        FROM all_tables WHERE env = 'LEFT' AND kind = 'VIEW')
),
final_records AS (
    SELECT * FROM run_records
    QUALIFY row_number() OVER (
        PARTITION BY run_id, db_name, tbl_name ORDER BY recorded_at DESC, record_id DESC) = 1
),
-- The rows of the payload and of its older copy, with the depot read as a partition value.
payloads AS (
    SELECT * REPLACE (nullif(nullif(depot, ''), '__HIVE_DEFAULT_PARTITION__') AS depot)
    FROM (SELECT *, true AS is_source FROM payload_source
        UNION ALL SELECT *, false FROM payload_target)
),
payload_differences AS (
    SELECT depot, scan_month, sum(s)::BIGINT AS source_rows, sum(t)::BIGINT AS target_rows,
        sum(greatest(s - t, 0))::BIGINT AS missing_rows,
        sum(greatest(t - s, 0))::BIGINT AS extra_rows,
        (sum(charge * s) FILTER (s > 0))::DECIMAL(17, 2) AS source_charge
    FROM (SELECT * EXCLUDE (is_source), count(*) FILTER (is_source) AS s,
            count(*) FILTER (NOT is_source) AS t
        FROM payloads GROUP BY ALL)
    GROUP BY ALL
)
