"""Check whether each target table in a catalog can be reloaded from its source without data loss.

The rules match :mod:`lakeshift.comparison.type_trees`, which a load applies to a single pair of
schemas. Here they are column expressions over type strings, so one join checks the whole catalog
without collecting any schema to the driver. Only the columns that differ are parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    greatest,
    lit,
    lower,
    nvl,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lakeshift.comparison.type_trees import HOLDERS, INTEGER_DIGITS
from lakeshift.functions import ddl
from lakeshift.functions.conditions import case_when, null_as_false
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.vocabulary import LEFT, NATIVE_KINDS, RIGHT

# Matches a type with an optional leading field name and trailing "<", or a closing ">".
_TYPE_TOKEN_PATTERN = (
    r"(?:(`[^`]*`|[^<>,:`\s]+)\s*:\s*)?(\w[\w ]*(?:\([^)]*\))?)\s*<?|>"
)
_SIZED_TYPE_PATTERN = r"(\w+)(?:\((\d+)(?:,(\d+))?\))?"
# ``within`` encodes the paths and types of all of a node's ancestors.
_TYPE_NODES_SCHEMA = "array<struct<within: string, path: string, type: string>>"
_DEFAULT_PRECISION = 10


def parse_type_nodes(fields: Column) -> Column:
    """Parse a ``name:type,...`` string into an array of type tree nodes, in pre-order."""

    def consume_token(state: Column, token: Column) -> Column:
        stack, nodes = state["unclosed"], state["nodes"]
        parent = try_element_at(stack, lit(-1))
        ancestors = concat_ws(" ", parent["within"], parent["path"], parent["type"])
        in_map = parent["type"] == "map"
        name = case_when(
            (parent["type"] == "array", "element"),
            (in_map & array_contains(nodes["within"], ancestors), "value"),
            (in_map, "key"),
            otherwise=btrim(regexp_extract(token, _TYPE_TOKEN_PATTERN, 1), lit("`")),
        )
        node = struct(
            ancestors.alias("within"),
            concat_ws(".", parent["path"], name).alias("path"),
            replace(regexp_extract(token, _TYPE_TOKEN_PATTERN, 2), lit(" ")).alias(
                "type"
            ),
        )
        next_stack = case_when(
            (token == ">", F.slice(stack, 1, greatest(F.size(stack) - 1, lit(0)))),
            (token.endswith("<"), array_append(stack, node)),
            otherwise=stack,
        )
        next_nodes = when(token == ">", nodes).otherwise(array_append(nodes, node))
        return struct(next_stack.alias("unclosed"), next_nodes.alias("nodes"))

    empty_nodes = array().cast(_TYPE_NODES_SCHEMA)
    initial_state = struct(empty_nodes.alias("unclosed"), empty_nodes.alias("nodes"))
    return aggregate(
        regexp_extract_all(fields, lit(_TYPE_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
    )["nodes"]


def _parse_type_size(type_text: Column) -> tuple[Column, Column, Column]:
    """Parse a type string into (base type, character length or integer digits, scale)."""
    base_type, size, scale_text = (
        regexp_extract(type_text, _SIZED_TYPE_PATTERN, group) for group in (1, 2, 3)
    )
    default_sizes = {**INTEGER_DIGITS, "decimal": _DEFAULT_PRECISION}
    default_size = case_when(
        *((base_type == name, digits) for name, digits in default_sizes.items())
    )
    scale = nvl(scale_text.try_cast("int"), lit(0))
    return base_type, nvl(size.try_cast("int"), default_size) - scale, scale


def is_lossless_cast(source_type: Column, target_type: Column) -> Column:
    """Check whether ``source_type`` casts losslessly to ``target_type``; false if that is null."""
    (source_base, source_size, source_scale), (
        target_base,
        target_size,
        target_scale,
    ) = map(_parse_type_size, (source_type, target_type))
    is_integer = source_base.isin(*INTEGER_DIGITS)
    is_bounded_string = source_base.isin("char", "varchar")
    is_same_family = (
        (source_base == target_base)
        | (is_integer & target_base.isin(*INTEGER_DIGITS, "decimal"))
        | (is_bounded_string & (target_base == "varchar"))
    )
    widening_casts = [
        f"{narrow} {wide}"
        for narrow, wider_types in HOLDERS.items()
        for wide in sorted(wider_types)
    ]
    return null_as_false(
        (source_type == target_type)
        | (
            is_same_family
            & (source_size <= target_size)
            & (source_scale <= target_scale)
        )
        | ((is_bounded_string | (source_base == "decimal")) & (target_type == "string"))
        | concat_ws(" ", source_type, target_type).isin(widening_casts)
    )


def _diff_type_nodes(source: Column, target: Column) -> Column:
    """Return (path, is_safe) for each source node that differs in the target.

    Descendants of a node that is missing or has changed type are omitted.
    """

    def add_target_type(node: Column) -> Column:
        node_key = node.dropFields("type")
        matches = F.filter(
            target, lambda target_node: target_node.dropFields("type") == node_key
        )
        return node.withField("new_type", get(matches, 0)["type"])

    def is_changed(node: Column) -> Column:
        has_parent = (node["within"] == "") | array_contains(
            target["within"], node["within"]
        )
        return has_parent & ~node["type"].eqNullSafe(node["new_type"])

    def classify_change(node: Column) -> Column:
        is_safe = is_lossless_cast(node["type"], node["new_type"])
        return struct(node["path"].alias("path"), is_safe.alias("is_safe"))

    return transform(
        F.filter(transform(source, add_target_type), is_changed), classify_change
    )


def _get_table_schemas(catalog: Catalog, env: str, alias: str) -> DataFrame:
    """Return each native table's column ``names``, partition ``keys`` and all typed ``fields``."""
    ddl_text = col("ddl")
    data_lines = col("own")
    partition_lines = col("keys")
    line_columns = {
        "own": ddl.column_lines(ddl_text),
        "keys": ddl.partition_column_lines(ddl_text),
    }
    all_lines = concat(data_lines, partition_lines)
    fields = zip_with(
        ddl.column_names(all_lines),
        ddl.column_types(all_lines),
        lambda name, type_text: lower(format_string("`%s`:%s", name, type_text)),
    )
    schema = struct(
        ddl.column_names(lower(data_lines)).alias("names"),
        ddl.column_names(lower(partition_lines)).alias("keys"),
        fields.alias("fields"),
    )
    tables = catalog.tables(env, NATIVE_KINDS).withColumns(line_columns)
    return tables.select(*TABLE_KEY, schema.alias(alias))


def check_schema_compatibility(catalog: Catalog) -> DataFrame:
    """Return a verdict, ``lossy_paths`` and ``widened_paths`` for each pair of native tables.

    UNKNOWN        The source or target DDL lists no columns.
    REPARTITIONED  The partition columns differ in name or order.
    LOSSY          The target lacks a column or nested field, or can't hold all its values.
    BY_NAME        All values fit, but loading by position would misalign some of them.
    WIDENED        All values fit by position, and some types are widened.
    SAME           Names, order and types match, ignoring case and spaces.

    Paths, such as ``route.stops.element.city``, are lowercase and listed in source order.
    """
    source, target = col("source"), col("target")
    table_pairs = _get_table_schemas(catalog, LEFT, "source").join(
        _get_table_schemas(catalog, RIGHT, "target"), TABLE_KEY
    )

    def parse_unmatched_fields(schema: Column, other_schema: Column) -> Column:
        return parse_type_nodes(
            array_join(array_except(schema["fields"], other_schema["fields"]), ",")
        )

    def get_changed_paths(is_safe: bool) -> Column:
        return F.filter("changes", lambda change: change["is_safe"] == is_safe)["path"]

    source_nodes = col("old")
    target_nodes = col("new")
    verdict = case_when(
        (
            ~null_as_false(
                (F.size(source["names"]) > 0) & (F.size(target["names"]) > 0)
            ),
            "UNKNOWN",
        ),
        (source["keys"] != target["keys"], "REPARTITIONED"),
        (F.size(get_changed_paths(False)) > 0, "LOSSY"),
        (
            (source["names"] != target["names"])
            | (source_nodes["path"] != target_nodes["path"]),
            "BY_NAME",
        ),
        (F.size("changes") > 0, "WIDENED"),
        otherwise="SAME",
    )
    node_columns = {
        "old": parse_unmatched_fields(source, target),
        "new": parse_unmatched_fields(target, source),
    }
    return (
        table_pairs.withColumns(node_columns)
        .withColumn("changes", _diff_type_nodes(source_nodes, target_nodes))
        .select(
            *TABLE_KEY,
            verdict.alias("verdict"),
            get_changed_paths(False).alias("lossy_paths"),
            get_changed_paths(True).alias("widened_paths"),
        )
    )
