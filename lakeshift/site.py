"""Default cluster configuration for built-in jobs that are called without settings."""

from lakeshift.settings import TableSelection, Settings
from lakeshift.vocabulary import NATIVE_KINDS

TARGET_NAMESPACE = "hdfs://newlake"
NEW_STORAGE = "ofs://vault"
STAGING_STORAGE = "s3a://stage.example"

NATIVE_TABLES = TableSelection(kinds=NATIVE_KINDS)
PAYLOAD_PARTITION_COLUMNS = ("depot", "scan_month")


def make_preset(**options) -> Settings:
    """Build settings from the site defaults, which fix run time and marker for reproducibility."""
    defaults = {
        "target_namespace": TARGET_NAMESPACE,
        "run_time": "2025-01-01 00:00:00",
        "run_marker": "run1",
    }
    return Settings(**(defaults | options))


# Use DIRECT_PRESET if the clusters can read each other's storage, and STAGED_PRESET otherwise.
DIRECT_PRESET = make_preset()
STAGED_PRESET = make_preset(staging_storage=STAGING_STORAGE)
