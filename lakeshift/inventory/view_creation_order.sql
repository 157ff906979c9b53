WITH RECURSIVE resolved AS (
    SELECT r.tbl_id, t.tbl_id AS needs, t.kind
    FROM view_reads r LEFT JOIN source_tables t ON t.db_name = read_db AND t.tbl_name = read_tbl
), reach(tbl_id, reached) AS (
    SELECT tbl_id, tbl_id FROM source_tables WHERE kind = 'VIEW'
    UNION SELECT reach.tbl_id, needs FROM reach JOIN resolved e ON e.tbl_id = reached
        AND kind = 'VIEW'
), judged AS (
    SELECT tbl_id,
        CASE WHEN bool_or(reached IN (SELECT e.tbl_id FROM resolved e
                JOIN reach back ON back.tbl_id = e.needs AND back.reached = e.tbl_id)) THEN 'CYCLE'
            WHEN bool_or(reached IN (SELECT tbl_id FROM resolved WHERE needs IS NULL)) THEN 'BROKEN'
            ELSE 'READY' END AS status
    FROM reach GROUP BY tbl_id
), walks(tbl_id, reached, steps) AS (
    SELECT tbl_id, tbl_id, 1 FROM judged WHERE status <> 'CYCLE'
    UNION SELECT walks.tbl_id, needs, steps + 1
    FROM walks JOIN resolved e ON e.tbl_id = reached AND kind = 'VIEW'
)
SELECT db_name, tbl_name, status, max(steps) AS wave
FROM printed JOIN judged USING (tbl_id) LEFT JOIN walks USING (tbl_id) GROUP BY ALL
