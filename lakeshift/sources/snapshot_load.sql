WITH judged AS (
    SELECT snapshot_id, if(json_valid(doc_text), doc_text, '{}')::JSON -> 'databases' AS databases,
        json_type(databases) IS DISTINCT FROM 'OBJECT' AS rejected
    FROM saved_snapshots
), dbs AS (
    SELECT snapshot_id, unnest(map_entries(databases::MAP(VARCHAR, JSON))) AS db
    FROM judged WHERE NOT rejected
), tbls AS (
    SELECT *, unnest(map_entries((db.value -> 'tables')::MAP(VARCHAR, JSON))) AS tbl FROM dbs
), sides AS (
    SELECT *, unnest(map_entries((tbl.value -> 'environments')::MAP(VARCHAR, JSON))) AS side
        FROM tbls
), entries AS (
    SELECT *, coalesce(map_values((side.value -> 'partitions')::MAP(VARCHAR, VARCHAR)), [])
        AS places
    FROM sides
)
SELECT snapshot_id, db.key AS db_name, tbl.key AS tbl_name, side.key AS env, false AS rejected,
    coalesce((side.value ->> 'exists') = 'true', false) AS table_exists,
    tbl.value ->> 'phaseState' AS phase_state, side.value ->> 'owner' AS owner_name,
    coalesce(json_array_length(side.value -> 'definition'), 0)::INT AS line_count,
    len(places)::INT AS partition_count,
    len([p FOR p IN places IF p = 'NOT_SET'])::INT AS unset_partitions
FROM entries
UNION ALL BY NAME
SELECT snapshot_id, rejected FROM judged WHERE rejected
