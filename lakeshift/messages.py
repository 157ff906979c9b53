"""Messages for reason and issue codes. Tables store the codes; reports look up the messages."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import lit, map_from_arrays, try_element_at

MESSAGES = {
    # Reasons a table is excluded.
    "DATABASE": "Its database doesn't match the database pattern.",
    "REMNANT": "It is a working table of an earlier run.",
    "NOT_INCLUDED": "Its name doesn't match the include pattern.",
    "EXCLUDED": "Its name matches the exclude pattern.",
    "UNREADABLE": "Its definition is missing or of no known form.",
    "EXTERNAL": "External tables aren't selected.",
    "MANAGED": "Managed tables aren't selected.",
    "ACID": "Transactional tables aren't selected.",
    "VIEW": "Views move in a run of their own, after the tables.",
    "NON_NATIVE": "Tables behind a connector aren't selected.",
    "NOT_ACID": "Only transactional tables are selected.",
    "NOT_VIEW": "Only views are selected.",
    "NOT_NON_NATIVE": "Only tables behind a connector are selected.",
    "TARGET_KIND": "The target's table of this name is of a kind that isn't selected.",
    "ONLY_ON_TARGET": "Only the target has it, and sync is off.",
    "PARTITIONS": "It has more partitions than the selection allows.",
    "SIZE": "It is larger than the selection allows.",
    "FLAGGED": "An earlier run has moved it to new storage.",
    "ALREADY_THERE": "It lies on the new storage already.",
    "DONE_BEFORE": "An earlier run has rebuilt it in place.",
    "ALREADY_ICEBERG": "It is an Iceberg table already.",
    # Reasons a table is rejected.
    "EXISTS": "The target has a table of this name. Drop it, or turn sync on.",
    "UP_TO_DATE": "The target's table has the same structure, and there are no partitions to add.",
    "TARGET_PURGES": "The target's table differs but owns its data, so it isn't replaced.",
    "TARGET_IS_LINKED": "Loading the target's table would overwrite the source's own files.",
    "LOSSY_TARGET": "The target's table can't hold all values of the source, so it isn't reloaded.",
    "NO_DATABASE_FOLDER": "Replication hasn't brought its database's folder to the standby.",
    "NO_TABLE_FOLDER": "Replication hasn't brought its folder to the standby.",
    "PARTITIONS_MISSING": "Replication hasn't brought all its partitions' folders to the standby.",
    "SCHEMA_FILE_CONTESTED": "Another table's different schema file would take the same place.",
    "SCHEMA_FILE_MISSING": "Its Avro schema file couldn't be copied, so it wasn't created.",
    "MISSING": "The target has no native table of this name to convert.",
    "INELIGIBLE": "Two clusters can't share the files of a transactional table.",
    "TOO_MANY_PARTITIONS": "It has more partitions than this way of copying is trusted with.",
    "BUCKETS_INTENDED": "It has too many buckets for them to be artificial.",
    "ACID_ACROSS_VERSIONS": "A transactional export can't be imported by another version.",
    "ACID_FILES": "A new table can't take over the files of a transactional one.",
    "UNKNOWN_LOCATION": "The location of a partition isn't known.",
    "UNTRANSLATABLE": "A partition's location is unknown, or outside the table and unmapped.",
    "NAME_MISMATCH": "Its folder isn't named after it.",
    "ODD_PARTITIONS": "A partition's folder isn't named after its table and itself.",
    "OUTSIDE_HOME": "The location map sends it, or a partition, out of its database's home.",
    "NOT_EXTERNAL": "Only external tables can be converted in place.",
    "BAD_FORMAT": "Iceberg can keep only ORC, Parquet and Avro files.",
    "HAS_STORAGE_HANDLER": "A storage handler is in charge of its data already.",
    "NO_SERDE": "Its definition has no serde clause to replace.",
    "ARCHIVE_EXISTS": "Another table has the name that its archive would take.",
    "TARGET_OCCUPIED": "One of its new folders has, or would get, files that aren't its own.",
    "COPY_FAILED": "Not all of its data arrived, so its catalog entries weren't changed.",
    "NOT_AT_REST": "It was still being written to after the last copy, so it wasn't switched.",
    "TABLE_CHANGED": "It was dropped, moved or redefined during its copy. Plan it again.",
    "STATEMENT_FAILED": "The warehouse rejected one of its statements.",
    "UNDO_FAILED": "It is half switched: a statement was rejected, and so was undoing the others.",
    # Applied changes and warnings that need review.
    "FORM_FEED": "The form feed separator is now written in octal.",
    "ORC": "A delimited row format was removed from an ORC table.",
    "RC": "A delimited row format was removed from an RCFile table.",
    "PARQUET": "The Parquet table now has the Parquet serde.",
    "TEXTFILE": "The delimiters moved into the serde properties.",
    "STRUCT_ESCAPE": "Struct field names were quoted.",
    "LEGACY_SERDE": "A retired serde class was replaced.",
    "CONVERTED_TO_EXTERNAL": "The managed table becomes an external one.",
    "BUCKETS_REMOVED": "Its few buckets count as artificial and were removed.",
    "PURGE_WITHHELD": "The source owns its data, but the new table doesn't.",
    "LOCATION_STRIPPED": "The new table takes its database's default location.",
    "NOT_CONVERTED_TO_ICEBERG": "Its storage clauses can't be rewritten for Iceberg, and stay.",
    "AS_PRINTED": "The definition is unchanged. What it refers to must exist on the target.",
    "STANDARD_PARTITIONS_ONLY": "Only partitions in standard folders of the table are discovered.",
    "ODD_PLACES": "Some partitions lie outside their standard folders, and are registered there.",
    "DELETES_DATA": "The target's table owns its files, so it is disowned before it is dropped.",
    "OVERWRITES_SOURCE": "The target's table lies in the source's folder, so it isn't reloaded.",
    "SCHEMA_DIFFERS": "The target's table is reloaded although its structure differs.",
    "TARGET_SHARES_FOLDER": "The target's old or new folder holds the source's. Check it first.",
    "RELATIVE_SCHEMA_URL": "Its schema URL names no storage, and is taken to mean the default one.",
    "READS_MISSING_TABLE": "It reads a table that the target doesn't have.",
}


@cache
def _message_map() -> Column:
    return map_from_arrays(lit(list(MESSAGES)), lit(list(MESSAGES.values())))


def lookup_message(code: Column) -> Column:
    return try_element_at(_message_map(), code)
