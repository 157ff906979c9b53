"""Build a SparkSession tuned for migration jobs. The jobs also work with any other session."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The query plans have many expressions and stages, so explaining and recompiling them is slow.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Property keys don't need ICU case mappings, which take seconds to load in each JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a call site for each column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

#: JVM option for local runs. Without its native library, Hadoop spawns ``chmod`` for every file
#: and folder it creates on mounted storage. VFORK avoids an extra Java helper process per call.
VFORK_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName("lakeshift")
    return builder.config(map={**RECOMMENDED_CONF, **(overrides or {})}).getOrCreate()
