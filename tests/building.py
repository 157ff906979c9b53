"""Helpers for building small test datasets and reading job output."""

from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeshift.sources.catalog import Catalog
from lakeshift.sources.schemas import SCHEMAS

PAYLOAD_SCHEMA = """scan_id bigint, scanned_at timestamp, pieces int, charge decimal(7,2),
    note string, route struct<origin: string, hops: int>, marks array<string>, depot string,
    scan_month date"""

NOON = datetime(2024, 11, 5, 12, tzinfo=UTC)

_HIVE_PACKAGE = "org.apache.hadoop.hive"


def storage_clause(
    serde: str | None, input_format: str, output_format: str, *serde_properties: str
) -> list[str]:
    row_format = ["ROW FORMAT SERDE", f"'{_HIVE_PACKAGE}.{serde}'"] if serde else []
    formats = [
        "STORED AS INPUTFORMAT",
        f"'{_HIVE_PACKAGE}.{input_format}'",
        "OUTPUTFORMAT",
        f"'{_HIVE_PACKAGE}.{output_format}'",
    ]
    return [*row_format, *serde_properties, *formats]


ORC_FORMATS = ("ql.io.orc.OrcInputFormat", "ql.io.orc.OrcOutputFormat")
RC_FORMATS = ("ql.io.RCFileInputFormat", "ql.io.RCFileOutputFormat")
PARQUET_FORMATS = ("ql.io.MapredParquetInputFormat", "ql.io.MapredParquetOutputFormat")
TEXT_FORMATS = ("TextInputFormat", "ql.io.HiveIgnoreKeyTextOutputFormat")
ORC = storage_clause("ql.io.orc.OrcSerde", *ORC_FORMATS)


def close_ddl_list(lines: list[str]) -> list[str]:
    """Append a comma to each line except the last, which gets a closing parenthesis."""
    return [f"{line}," for line in lines[:-1]] + [f"{line})" for line in lines[-1:]]


def delimited_storage_clause(
    options: dict[str, str], use_sequence_file: bool = False
) -> list[str]:
    property_lines = close_ddl_list(
        [f"'{key}'='{value}'" for key, value in options.items()]
    )
    formats = (
        ("SequenceFileInputFormat", "Output") if use_sequence_file else TEXT_FORMATS
    )
    return storage_clause(
        "LazySimpleSerDe",
        *formats,
        *(property_lines and ["WITH SERDEPROPERTIES (", *property_lines]),
    )


CSV = storage_clause(
    "OpenCSVSerde", *TEXT_FORMATS, "WITH SERDEPROPERTIES (", r"'separatorChar'='\;')"
)
JSON = storage_clause("JsonSerDe", *TEXT_FORMATS)


def make_ddl_lines(
    name: str,
    location: str | None,
    kind: str = "EXTERNAL",
    columns=("`id` bigint", "`note` string"),
    partition_by=(),
    buckets: int = 0,
    stored=tuple(ORC),
    properties=(),
) -> list[str]:
    """Build SHOW CREATE TABLE output. ``properties`` is a dict, or pairs to allow duplicate keys."""
    pairs = list(properties.items() if isinstance(properties, dict) else properties)
    if kind == "ACID":
        pairs.append(("transactional", "true"))
    lines = [f"CREATE {'EXTERNAL ' if kind == 'EXTERNAL' else ''}TABLE `{name}`("]
    lines += close_ddl_list(list(columns))
    if partition_by:
        lines += [
            "PARTITIONED BY (",
            *close_ddl_list([f"`{key}` string" for key in partition_by]),
        ]
    if buckets:
        lines += [
            "CLUSTERED BY (",
            "id)",
            "SORTED BY (",
            "id ASC)",
            f"INTO {buckets} BUCKETS",
        ]
    lines += stored
    if location is not None:
        lines += ["LOCATION", f"'{location}'"]
    if pairs:
        lines += [
            "TBLPROPERTIES (",
            *close_ddl_list([f"'{key}'='{value}'" for key, value in pairs]),
        ]
    return lines


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def evaluate(
    spark: SparkSession, column: Column, values, data_type: str = "string"
) -> list:
    """Evaluate a column expression for each value, supplied as the input column ``x``."""
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return df.select(column).toArrow().column(0).to_pylist()


def with_large_size_estimate(df: DataFrame) -> DataFrame:
    """Return the same rows with the plan's size estimate inflated, as if filtered from a 160 MB input."""
    empty_df = df.sparkSession.range(20_000_000).where("false")
    return df.union(empty_df.selectExpr(*(f"NULL AS {name}" for name in df.columns)))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def has_join(df: DataFrame) -> bool:
    return "Join " in df._jdf.queryExecution().optimizedPlan().toString()


def get_file_mtimes(directory: Path, pattern: str = "part-*") -> dict[str, int]:
    """Recursively map matching file paths to their modification times, skipping hidden files."""
    paths = (path for path in directory.rglob(pattern) if not path.name.startswith("."))
    return {str(path): path.stat().st_mtime_ns for path in paths}


def read_text_output(directory: Path) -> str:
    """Concatenate the part files of a text output in filename order."""
    return "".join(
        path.read_bytes().decode() for path in sorted(directory.glob("part-*"))
    )


def read_script(
    output_dir: Path, env: str, database: str = "db", kind: str = "execute"
) -> list[str]:
    """Read a generated script and split it into statements."""
    script_dir = (
        output_dir / "scripts" / f"script={kind}" / f"env={env}" / f"db_name={database}"
    )
    return read_text_output(script_dir).split(";\n")[:-1]


class WarehouseBuilder:
    """Builder for a test data directory. Tables default to the database ``db``."""

    def __init__(self):
        self.rows = {
            name: [] for name in (*SCHEMAS, "payload_source", "payload_target")
        }
        self._ids = count(1)
        self._databases = {}

    def add(self, table: str, **values) -> None:
        self.rows[table].append(values)

    def database(self, name: str = "db", env: str = "LEFT", **columns) -> int:
        if (env, name) not in self._databases:
            self._databases[env, name] = next(self._ids)
            self.add(
                "meta_dbs",
                db_id=self._databases[env, name],
                env=env,
                db_name=name,
                **columns,
            )
        return self._databases[env, name]

    def _descriptor(self, location: str | None) -> int:
        sd_id = next(self._ids)
        self.add("meta_sds", sd_id=sd_id, location_uri=location)
        return sd_id

    def printed(
        self, name: str, ddl_lines, env="LEFT", db="db", owner="ann", location=None
    ) -> int:
        tbl_id = next(self._ids)
        self.add(
            "meta_tbls",
            tbl_id=tbl_id,
            db_id=self.database(db, env),
            tbl_name=name,
            sd_id=self._descriptor(location),
            owner_name=owner,
            ddl_lines=ddl_lines,
        )
        return tbl_id

    def table(
        self, name: str, env="LEFT", db="db", location="", partitions=(), **ddl_options
    ) -> int:
        """Add a table and the given partitions, using the standard warehouse paths by default."""
        if location == "":
            location = f"hdfs://{'oldlake' if env == 'LEFT' else 'newlake'}/data/{db}.db/{name}"
        if partitions:
            ddl_options.setdefault(
                "partition_by", [p.split("=")[0] for p in partitions[0].split("/")]
            )
        tbl_id = self.printed(
            name,
            make_ddl_lines(name, location, **ddl_options),
            env,
            db,
            location=location,
        )
        for part_name in partitions:
            self.partition(tbl_id, part_name, f"{location}/{part_name}")
        return tbl_id

    def view(
        self, name: str, *source_tables: str, env: str = "LEFT", db: str = "db"
    ) -> int:
        join_clauses = [
            f"JOIN `{source.replace('.', '`.`')}`" for source in source_tables
        ]
        return self.printed(
            name, [f"CREATE VIEW `{db}`.`{name}` AS SELECT 1", *join_clauses], env, db
        )

    def partition(self, tbl_id: int, part_name: str, location: str | None) -> None:
        ids = {
            "part_id": next(self._ids),
            "tbl_id": tbl_id,
            "sd_id": self._descriptor(location),
        }
        self.add("meta_partitions", part_name=part_name, **ids)

    def file(
        self, path: str, size: int = 1, modified_at: datetime = NOON, crc=None
    ) -> None:
        dir_path, _, name = path.rpartition("/")
        row = {"dir_path": dir_path, "file_name": name, "size_bytes": size, "crc": crc}
        self.add("storage_files", modified_at=modified_at, **row)

    def mapping(
        self, source: str, target: str | None, table_type: str = "EXTERNAL_TABLE"
    ) -> None:
        self.add(
            "location_map",
            source_prefix=source,
            table_type=table_type,
            target_prefix=target,
        )

    def write(self, data_dir: Path, batch: int = 0) -> str:
        """Flush the buffered rows to ``data_dir`` as one Parquet file per table for this batch."""
        for name, rows in self.rows.items():
            path = data_dir / f"{name}.parquet" / f"{batch}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            if rows or batch == 0:
                pq.write_table(
                    make_arrow_table(rows, SCHEMAS.get(name, PAYLOAD_SCHEMA)), path
                )
            rows.clear()
        return str(data_dir)

    def catalog(self, spark: SparkSession, base_dir: Path) -> Catalog:
        return Catalog.from_parquet(spark, self.write(base_dir / "data"))
