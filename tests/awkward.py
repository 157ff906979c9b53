"""Synthetic test data for a small warehouse made up mostly of edge cases."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.building import (
    ORC,
    ORC_FORMATS,
    PARQUET_FORMATS,
    RC_FORMATS,
    TEXT_FORMATS,
    WarehouseBuilder,
    make_ddl_lines,
    storage_clause,
)

DATABASES = ["core_lake", "a_raw_1", "größe_ods_2", "b_lab_3", "lake$4", "data"]
TABLE_NAMES = [
    "gate_events",
    "t",
    "t_v2",
    "T",
    "a$1",
    "süd",
    "tmp_x",
    "x_bak",
    "mig_shadow_t",
    "data",
]
TABLE_NAMES += ["t_storage_migration", *(f"n{number}" for number in range(30))]
NAMESPACES = ["hdfs://oldlake"] * 4 + [
    "hdfs://nn:10020",
    "hdfs://",
    "",
    "gs://cold",
    "ofs://vault",
]
ROOTS = ["/data", "/data/data", "/database2", "/data/hold", "/lake/external", "/w\\x$1"]
COLUMN_DEFINITIONS = [
    "`id` bigint",
    "`id` int",
    "`price` decimal(7,2)",
    "`note` string COMMENT 'LOCATION, (see) struct<a:int>'",
    "`memo` string COMMENT 'one\nLOCATION\n'",
    "`s` struct<from:string,`to`:array<STRUCT<n:decimal(7,2),m:int>>>",
    "`m` map<string,int>",
]
DELIMITED_CLAUSE = [
    "ROW FORMAT DELIMITED",
    r"FIELDS TERMINATED BY '\f'",
    r"LINES TERMINATED BY '\n'",
]
SERDE_PATH_CLAUSE = [
    "WITH SERDEPROPERTIES (",
    "'k'='v',",
    "'path'='hdfs://oldlake/else')",
]
STORAGE_CLAUSES = [
    ORC,
    ORC,
    storage_clause(
        "ql.io.parquet.serde.ParquetHiveSerDe", *PARQUET_FORMATS, *SERDE_PATH_CLAUSE
    ),
    storage_clause("serde2.lazy.LazySimpleSerDe", *PARQUET_FORMATS),
    storage_clause("serde2.lazy.LazySimpleSerDe", *TEXT_FORMATS),
    storage_clause(
        "serde2.lazy.LazySimpleSerDe",
        "SequenceFileInputFormat",
        "SequenceFileOutputFormat",
    ),
    storage_clause("serde2.columnar.LazyBinaryColumnarSerDe", *RC_FORMATS),
    storage_clause(
        "serde2.avro.AvroSerDe", "AvroContainerInputFormat", "AvroContainerOutputFormat"
    ),
    storage_clause("contrib.serde2.RegexSerDe", *TEXT_FORMATS),
    storage_clause(None, *ORC_FORMATS, *DELIMITED_CLAUSE, *SERDE_PATH_CLAUSE),
    storage_clause(None, *RC_FORMATS, *DELIMITED_CLAUSE[:2]),
    storage_clause(None, *PARQUET_FORMATS),
    storage_clause(None, *TEXT_FORMATS, *DELIMITED_CLAUSE, *SERDE_PATH_CLAUSE),
    storage_clause(
        None,
        *TEXT_FORMATS,
        DELIMITED_CLAUSE[0],
        "FIELDS TERMINATED BY '$'",
        *SERDE_PATH_CLAUSE,
    ),
    ["STORED BY", "'org.apache.iceberg.mr.hive.HiveIcebergStorageHandler'"],
    ["STORED BY ICEBERG"],
]
PROPERTIES = [
    ("transactional_properties", "default"),
    ("Transactional", "TRUE"),
    ("external.table.purge", "TRUE"),
    ("EXTERNAL.TABLE.PURGE", "false"),
    ("numFiles", "3"),
    ("discover.partitions", "false"),
    ("bucketing_version", "2"),
    ("Ärger", "first"),
    ("ärger", "second"),
    ("remark", " a='b', (c)\"$1\\ "),
    ("pair", "x'='y"),
    ("two", "lines\nhere"),
    ("empty", ""),
    ("path", "not the serde's"),
    ("Migration.Converted", "true"),
    ("migration.legacy_managed", "true"),
    ("migration.storage_migrated", "2024-01-01 00:00:00"),
    ("acid_inplace", " "),
    ("TRANSLATED_TO_EXTERNAL", "TRUE"),
    ("avro.schema.url", "schemas/v=2/t.avsc"),
    ("avro.schema.url", "hdfs://nn:8020/t.avsc/"),
]
DB_PARAMETERS = [
    None,
    "",
    "{}",
    "a=b",
    "{a=b, 'a'=\"c\", d=e=f, g=, repl.x=1, COMMENT=c}",
    " {a=c,z=1} ",
]
DEPOTS = [
    None,
    "",
    "__HIVE_DEFAULT_PARTITION__",
    "007",
    "7",
    "a/b=c: 50%",
    "it's+",
    "NULL",
]
NOTES = [
    None,
    "",
    " ",
    "NULL",
    r"\N",
    "\\",
    "a\\\fb\\n",
    "\r\n",
    'say "x"',
    r"\0\1",
    "倉庫 😀",
]
ROUTES = [None, {"origin": None, "hops": None}, {"origin": "", "hops": 0}]
MARKS = [None, [], [None], [""], ["a", None, "b"], ["b", None, "a"]]
PHASES = [
    "INIT",
    "CALCULATED_SQL",
    "APPLYING_SQL",
    "PROCESSED",
    "ERROR",
    "RETRY_SKIPPED_PAST_SUCCESS",
]
FREEZE_TIME = datetime(2024, 10, 1, tzinfo=UTC)


def make_payload_rows(seed: int, row_count: int = 150) -> list[dict]:
    rng = Random(seed)
    # The last two timestamps share a local time in zones where DST ended between them.
    timestamps = [None, FREEZE_TIME + timedelta(microseconds=1)]
    timestamps += [
        datetime(2024, 11, 3, hour, 45, 0, 999_999, tzinfo=UTC) for hour in (3, 4)
    ]
    rows = [
        {
            "scan_id": rng.choice([None, 1, 2**62]),
            "scanned_at": rng.choice(timestamps),
            "pieces": rng.choice([None, -1, 7]),
            "charge": rng.choice([None, Decimal("0.01"), Decimal("-99999.99")]),
            "note": rng.choice(NOTES),
            "route": rng.choice(ROUTES),
            "marks": rng.choice(MARKS),
            "depot": rng.choice(DEPOTS),
            "scan_month": rng.choice([None, date(2024, 7, 1), date(2024, 8, 1)]),
        }
        for _ in range(row_count)
    ]
    return rows + rows[:10]


def make_stale_copy(source: list[dict]) -> list[dict]:
    """Return a copy with one depot missing, one extra, and two slightly modified."""
    overrides_by_depot = {"7": {"marks": []}, "NULL": {"route": None}}
    copied_rows = [
        row | overrides_by_depot.get(row["depot"], {})
        for row in source
        if row["depot"] != "007"
    ]
    return copied_rows + [row | {"depot": "gone/1"} for row in source[:6]]


def build_edge_case_warehouse(seed: int) -> WarehouseBuilder:
    rng, warehouse = Random(seed), WarehouseBuilder()
    _add_databases(rng, warehouse)
    table_locations = ["hdfs://oldlake/data/shared"]
    for database in DATABASES:
        for name in TABLE_NAMES:
            _add_table_pair(rng, warehouse, database, name, table_locations)
    warehouse.table(
        "huge", db="core_lake", partitions=[f"dt={day}" for day in range(1001)]
    )
    warehouse.file("hdfs://oldlake/data/core_lake.db/huge/dt=1/f", 2**55 + 1)
    for count in (100, 101, 500, 501):
        partitions = [f"dt={day}" for day in range(count)]
        warehouse.table(
            f"limit_{count}",
            db="a_raw_1",
            kind="ACID",
            partitions=partitions,
            buckets=2,
        )
    warehouse.add(
        "meta_tbls", tbl_id=-1, db_id=-1, tbl_name="no_database", ddl_lines=[""]
    )
    warehouse.partition(-2, "dt=1", "hdfs://oldlake/no_table/dt=1")
    warehouse.file("hdfs://oldlake/no_table/dt=1/f")
    _add_mappings(rng, warehouse, table_locations)
    _add_history(rng, warehouse)
    warehouse.rows["payload_source"] = make_payload_rows(seed)
    warehouse.rows["payload_target"] = make_stale_copy(make_payload_rows(seed))
    return warehouse


def _add_databases(rng: Random, warehouse: WarehouseBuilder) -> None:
    env_databases = [
        ("LEFT", [*DATABASES, "no_tables"]),
        ("RIGHT", [*DATABASES[:4], "right_only"]),
    ]
    for env, names in env_databases:
        for name in names:
            uris = [
                None,
                "NOT_SET",
                "hdfs://h",
                f" hdfs://newlake/lake/external/{name}.db/ ",
                "/x/y",
            ]
            warehouse.database(
                name,
                env,
                location_uri=rng.choice(uris),
                managed_uri=rng.choice(uris),
                owner_name=rng.choice([None, "ann"]),
                owner_type=rng.choice([None, "USER", "USER", "ROLE"]),
                db_comment=rng.choice([None, " \t", "net, (see)"]),
                params_text=rng.choice(DB_PARAMETERS[-3:] + DB_PARAMETERS),
            )
    warehouse.table("t", env="RIGHT", db="right_only")
    plans = {
        "core_lake": (" lake/external/ ", "/lake/managed/core_lake.db/"),
        "a_raw_1": ("/lake/external", "/lake/managed"),
        "b_lab_3": ("/same", "same/b_lab_3.db"),
        "data": (None, "/x"),
        "nowhere": ("/a", "/b"),
    }
    for name, (external_dir, managed_dir) in plans.items():
        warehouse.add(
            "warehouse_plans",
            db_name=name,
            external_dir=external_dir,
            managed_dir=managed_dir,
        )


def _add_table_pair(
    rng: Random,
    warehouse: WarehouseBuilder,
    db: str,
    name: str,
    table_locations: list[str],
) -> None:
    table_spec = {
        "columns": rng.sample(COLUMN_DEFINITIONS, rng.randint(1, 4)),
        "partition_by": rng.choice([(), ("dt",), ("site", "dt")]),
        "buckets": rng.choice([0, 0, 1, 2, 3]),
        "stored": rng.choice(STORAGE_CLAUSES),
    }
    for env in rng.choice([["LEFT"]] * 4 + [["LEFT", "RIGHT"]] * 4 + [["RIGHT"]]):
        kind = rng.choice(
            ["EXTERNAL"] * 5
            + ["MANAGED", "MANAGED", "ACID", "ACID", "VIEW", "VIEW", ""]
        )
        location = f"{rng.choice(NAMESPACES)}{rng.choice(ROOTS)}/{db}.db/{name}"
        location = rng.choice(
            [location] * 9
            + [
                table_locations[0],
                table_locations[-1],
                f"{table_locations[-1]}/in",
                None,
            ]
        )
        if kind == "VIEW":
            ddl_lines = [f"CREATE VIEW `{name}` AS SELECT valid_from `no`.`table`"]
            for _ in range(rng.randint(0, 3)):
                ddl_lines += [
                    "from",
                    f"`{rng.choice(DATABASES[:3])}`.`{rng.choice(TABLE_NAMES)}` a",
                ]
        elif kind:
            properties = rng.sample(PROPERTIES, rng.randint(0, 4))
            ddl_location = location and location + rng.choice(["", "", "/"])
            ddl_lines = make_ddl_lines(
                f"{db}`.`{name}",
                ddl_location,
                kind,
                properties=properties,
                **table_spec,
            )
        else:
            ddl_lines = rng.choice(
                [None, [], [None], ["FAILED: no"], ["CREATE MATERIALIZED VIEW v"]]
            )
        if ddl_lines and rng.random() < 0.3:
            ddl_lines = [None, *(line and f"\t {line} \r" for line in ddl_lines), None]
        tbl_id = warehouse.printed(
            name, ddl_lines, env, db, rng.choice([None, "ann", "Ann"]), location
        )
        if location:
            table_locations.append(location)
            _add_contents(
                rng, warehouse, tbl_id, name, location, table_spec["partition_by"]
            )
        if rng.random() < 0.3:
            table_spec["columns"] = rng.sample(COLUMN_DEFINITIONS, rng.randint(1, 4))


def _add_contents(
    rng: Random, warehouse: WarehouseBuilder, tbl_id, name, location, partition_keys
) -> None:
    partition_values = ["1", "a=b", "x %3A", "süd", "__HIVE_DEFAULT_PARTITION__"]
    folders = [location, f"{location}/_tmp/dt=1", f"{location}_dropped"]
    for value in (
        rng.sample(partition_values, rng.randint(0, 3)) if partition_keys else []
    ):
        part_name = "/".join(f"{key}={value}" for key in partition_keys)
        default_location = f"{location}/{part_name}"
        nonstandard_locations = [
            None,
            "NOT_SET",
            f"{location}/odd",
            f"/{part_name}",
            f"s3a://b/alt/{name}/{part_name}",
        ]
        folder = rng.choice(
            [default_location] * 12
            + [f" {default_location}// ", *nonstandard_locations]
        )
        if rng.random() < 0.85:
            warehouse.partition(tbl_id, part_name, folder)
        folders += [default_location, f"{default_location}/delta_1"]
    for folder in folders:
        for file_name in rng.sample(["a", "b", "_SUCCESS"], rng.randint(0, 2)):
            # Seed by path so that duplicate listings of a file have identical metadata.
            file_rng = Random(f"{folder}/{file_name}")
            modified_at = FREEZE_TIME + timedelta(
                microseconds=file_rng.choice([-1, 0, 86_399_999_999, 10**11])
            )
            size = file_rng.choice([0, 5, 2**26, 2**34])
            crc = file_rng.choice([None, "x", "y"])
            for _ in range(rng.choice([1, 1, 2])):
                warehouse.file(f"{folder}/{file_name}", size, modified_at, crc)


def _add_mappings(
    rng: Random, warehouse: WarehouseBuilder, table_locations: list[str]
) -> None:
    unqualified_paths = sorted(
        {location for location in table_locations if location.startswith("/")}
    )
    prefixes = [
        "/data/data",
        "/data/hold",
        "/alt",
        "/lake/",
        *unqualified_paths[:6],
        f"{unqualified_paths[7]}/dt=1",
    ]
    warehouse.mapping("/data", "/lake/external")
    for prefix in prefixes:
        for table_type in rng.sample(
            ["EXTERNAL_TABLE", "MANAGED_TABLE"], rng.randint(1, 2)
        ):
            warehouse.mapping(
                prefix, rng.choice([None, "/lake/external", "/x"]), table_type
            )


def _add_history(rng: Random, warehouse: WarehouseBuilder) -> None:
    def make_issue():
        choices = {"env": [None, "LEFT"], "severity": [None, "ISSUE", "ERROR", "error"]}
        choices["message"] = [None, " ", "a", "B", "ä"]
        return rng.choice(
            [None, *[{key: rng.choice(v) for key, v in choices.items()}] * 5]
        )

    for index in range(400):
        common_fields = {
            "run_id": rng.randint(1, 3),
            "db_name": rng.choice(DATABASES[:3]),
        }
        record = {
            "record_id": index,
            "tbl_name": rng.choice(TABLE_NAMES[:14]),
            "recorded_at": FREEZE_TIME + timedelta(days=rng.randint(-1, 1)),
            "phase_state": rng.choice(PHASES),
            "remove_reason": rng.choice([None, None, None, ""]),
            "tbl_stats": rng.choice(
                [None, {}, {"data_size": 2**40, "partition_count": 3}]
            ),
            "issues": rng.choice(
                [None, [make_issue() for _ in range(rng.randint(0, 6))]]
            ),
        }
        for _ in range(rng.choice([1, 1, 2])):
            warehouse.add("run_records", **common_fields, **record)
        warehouse.add(
            "run_statements",
            **(common_fields | {"run_id": rng.randint(1, 12)}),
            statement_id=-index,
            env=rng.choice(["LEFT", "RIGHT"]),
            tbl_name=rng.choice([None, "", "a", "B", "ä"]),
            is_cleanup=rng.random() < 0.5,
            seq=rng.randint(1, 2),
            sql_text=rng.choice([None, " \n", "\t-- note", "USE x", "SELECT\n1 "]),
        )

    env_state = {
        "exists": True,
        "owner": "ann",
        "definition": ["a", None],
        "partitions": {"a": "NOT_SET"},
    }
    tables = {"t": {"environments": {"LEFT": env_state, "RIGHT": {}}}, "u": {}}
    valid_json = json.dumps({"databases": {"d": {"tables": tables}, "e": {}}}, indent=1)
    documents = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"databases": []}',
        '{"databases": {}}',
        valid_json,
    ]
    documents += [
        valid_json[:-1],
        valid_json[:60],
        f"{valid_json} x",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        f"{valid_json}]}}",
    ]
    documents += [valid_json.replace('"', "'"), f"\n {valid_json}\n"]
    for index, text in enumerate(documents):
        warehouse.add(
            "saved_snapshots", snapshot_id=index, saved_at=FREEZE_TIME, doc_text=text
        )
