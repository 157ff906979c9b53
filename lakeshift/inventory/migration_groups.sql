WITH RECURSIVE ties AS (
    SELECT r.db_name AS a, read_db AS b
    FROM view_reads r JOIN source_tables t ON t.db_name = read_db AND t.tbl_name = read_tbl
    UNION SELECT x.db_name, y.db_name FROM source_tables x JOIN source_tables y USING (location)
    WHERE x.native AND y.native
), reach(db_name, reached) AS (
    SELECT db_name, db_name FROM meta_dbs WHERE env = 'LEFT'
    UNION SELECT db_name, b FROM reach JOIN (FROM ties UNION SELECT b, a FROM ties) ON a = reached
), members AS (
    SELECT db_name, min(reached) AS group_name,
        (SELECT count(*) FROM source_tables t WHERE t.db_name = reach.db_name) AS table_count
    FROM reach GROUP BY db_name
)
SELECT db_name, group_name, count(*) OVER g AS group_databases,
    (sum(table_count) OVER g)::BIGINT AS group_tables
FROM members WINDOW g AS (PARTITION BY group_name)
