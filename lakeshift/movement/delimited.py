r"""Lossless reading and writing of delimited text tables.

Spark's CSV source can't distinguish the string ``\N`` from null, and alters line breaks in values.
Records use Hive escaping instead (ESCAPED BY '\\', serialization.escape.crlf): backslashes and
separators are backslash-escaped, ``\n`` and ``\r`` encode line breaks, and ``\N`` alone is null.
Each record is one line, which keeps uncompressed files splittable. Timestamps are in UTC.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, StructType

from lakeshift.errors import InvalidSettingsError
from lakeshift.functions.text import to_text, format_template, from_text
from lakeshift.movement.layout import columns

NULL_MARKER = r"\N"


def _replace_all(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = F.replace(text, lit(old), lit(new))
    return text


@dataclass(frozen=True)
class TextTable:
    location: str
    schema: StructType
    separator: str = "\x01"
    compression: str = "none"

    def __post_init__(self):
        if (
            len(self.separator) != 1
            or self.separator.isalnum()
            or self.separator in "\\\r\n"
        ):
            raise InvalidSettingsError(f"{self.separator!r} can't separate fields")
        nested_columns = [
            f.name for f in self.schema if not isinstance(f.dataType, AtomicType)
        ]
        if nested_columns:
            raise InvalidSettingsError(
                f"a text table can't hold the nested columns {nested_columns}"
            )

    def create(self, df: DataFrame) -> None:
        """Write the table. Its directory must not already exist."""
        escapes = [
            ("\\", r"\\"),
            (self.separator, f"\\{self.separator}"),
            ("\n", r"\n"),
            ("\r", r"\r"),
        ]
        fields = [
            coalesce(
                _replace_all(to_text(value, field.dataType), *escapes), lit(NULL_MARKER)
            )
            for value, field in zip(columns(self.schema.names), self.schema)
        ]
        lines = df.select(concat_ws(self.separator, *fields))
        lines.write.text(self.location, compression=self.compression)

    def records(self, spark: SparkSession) -> DataFrame:
        """Return each raw ``line`` and its parsed ``row`` (null if it doesn't match the schema)."""
        # Substitute placeholders \0 and \1 for escaped backslashes and separators during the split.
        masked_line = _replace_all(
            col("value"), (r"\\", r"\0"), (f"\\{self.separator}", r"\1")
        )
        unescapes = [
            (r"\n", "\n"),
            (r"\r", "\r"),
            (r"\1", self.separator),
            (r"\0", "\\"),
        ]
        fields = split(masked_line, f"\\Q{self.separator}\\E")
        lines = spark.read.options(ignoreCorruptFiles=False).text(self.location)
        lines = lines.select(col("value").alias("line"), fields.alias("fields"))

        values = []
        matches_schema = size("fields") == len(self.schema)
        for index, field in enumerate(self.schema):
            text = get("fields", index)
            value = from_text(_replace_all(text, *unescapes), field.dataType)
            values.append(when(text != NULL_MARKER, value).alias(field.name))
            matches_schema &= (text == NULL_MARKER) | col("row")[field.name].isNotNull()
        parsed_df = lines.withColumn("row", explode(array(struct(*values))))
        return parsed_df.select("line", when(matches_schema, col("row")).alias("row"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table. A malformed record fails the job."""
        message = format_template(
            "malformed record in {table}: {line}", table=self.location
        )
        is_valid = assert_true(col("row").isNotNull(), message).isNull()
        return self.records(spark).filter(is_valid).select("row.*")


def copy_text_table(
    spark: SparkSession,
    source: TextTable,
    location: str,
    compression: str = "gzip",
    quarantine: str | None = None,
) -> TextTable:
    """Copy a text table. Malformed records go to ``quarantine`` if set, or else fail the copy."""
    target = replace(source, location=location, compression=compression)
    if quarantine is None:
        target.create(source.read(spark))
        return target
    records = source.records(spark)
    is_malformed = col("row").isNull()
    records.filter(is_malformed).select("line").write.text(quarantine)
    target.create(records.filter(~is_malformed).select("row.*"))
    return target
