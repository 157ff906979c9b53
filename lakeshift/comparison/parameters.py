"""Merge source database parameters into the target databases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    btrim,
    coalesce,
    col,
    get,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from lakeshift.functions.conditions import case_when
from lakeshift.functions.statements import set_database_property
from lakeshift.functions.text import is_full_match, trimmed
from lakeshift.inventory.selection import validate_patterns
from lakeshift.locations.warehouses import target_database
from lakeshift.settings import Settings
from lakeshift.sources.catalog import Catalog
from lakeshift.sources.schemas import aggregate_db_parameters
from lakeshift.sources.scripts import Step, build_statements
from lakeshift.vocabulary import LEFT, RIGHT

# Keys that the warehouse reports as parameters but that are set through dedicated statements.
BUILT_IN_KEYS = (
    "LOCATION",
    "MANAGEDLOCATION",
    "COMMENT",
    "DB_NAME",
    "OWNER_NAME",
    "OWNER_TYPE",
)


def parse_database_parameters() -> Column:
    """Return a database's parameters as an ordered array of (prop_key, prop_value).

    Uses the extract's ``exact_params`` if present, and otherwise parses a ``params_text`` like
    ``{a=b, c=d}``. That format has no escaping, so values containing a comma or an equals sign
    can't be recovered from it.
    """

    def parse_entry(entry: Column) -> Column:
        parts = split(entry, "=")
        key, value = (btrim(trimmed(get(parts, index)), lit("'\"")) for index in (0, 1))
        is_valid = (size(parts) == 2) & (key != "") & (value != "")
        return when(is_valid, struct(key.alias("prop_key"), value.alias("prop_value")))

    entries_text = regexp_extract(trimmed(col("params_text")), r"(?s)\A\{(.*)\}\z", 1)
    return coalesce(
        "exact_params", array_compact(transform(split(entries_text, ","), parse_entry))
    )


def merge_parameters(catalog: Catalog, settings: Settings) -> DataFrame:
    """Return the merged target parameters for each source database, with a ``change`` type per key.

    Built-in keys and ``settings.skipped_database_keys`` aren't copied from the source. No parameter
    is deleted, and the last value of a duplicate key wins.
    """
    validate_patterns(catalog.spark, *settings.skipped_database_keys)
    key = col("prop_key")
    is_excluded = key.isin(*BUILT_IN_KEYS)
    for pattern in settings.skipped_database_keys:
        is_excluded |= is_full_match(key, pattern)

    def last_value_for_env(env: str) -> Column:
        return max_by("prop_value", when(col("env") == env, col("position")))

    target_value = col("old_value")
    source_value = col("carried")
    change = case_when(
        (source_value.isNull(), "KEEP"),
        (target_value.isNull(), "INSERT"),
        (target_value == source_value, "SAME"),
        otherwise="UPDATE",
    )
    params = parse_database_parameters()
    source_dbs = catalog.databases(LEFT).select(
        "db_name", target_database(settings).alias("target_db"), params.alias(LEFT)
    )
    target_dbs = (
        catalog.databases(RIGHT).select("db_name", params).toDF("target_db", RIGHT)
    )
    return (
        source_dbs.join(target_dbs, "target_db", "left")
        .unpivot("db_name", [LEFT, RIGHT], "env", "listed")
        .select("env", "db_name", posexplode("listed").alias("position", "pair"))
        .select("env", "db_name", "position", "pair.*")
        .filter((col("env") == RIGHT) | ~is_excluded)
        .groupBy("db_name", "prop_key")
        .agg(
            last_value_for_env(RIGHT).alias("old_value"),
            last_value_for_env(LEFT).alias("carried"),
        )
        .select(
            "db_name",
            key,
            change.alias("change"),
            target_value,
            coalesce(source_value, target_value).alias("new_value"),
        )
    )


def serialize_parameters(merged_df: DataFrame) -> DataFrame:
    """Aggregate merged parameters into (db_name, exact_params, params_text).

    Group size is bounded, since each group comes from one source and one target parameter list.
    """
    return merged_df.groupBy("db_name").agg(
        *aggregate_db_parameters("prop_key", "new_value")
    )


def build_upsert_statements(
    merged_df: DataFrame, settings: Settings, first_seq: int = 1
) -> DataFrame:
    """Build one statement for each parameter that is missing or different on the target."""
    changed_df = merged_df.filter(col("change").isin("INSERT", "UPDATE"))
    target_db = target_database(settings)
    sql = set_database_property(target_db, col("prop_key"), col("new_value"))
    steps = [Step("SET_PARAMETER", RIGHT, sql)]
    return build_statements(
        changed_df.withColumn("target_db", target_db), steps, first_seq
    )
