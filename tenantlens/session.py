"""A SparkSession configured for these jobs.

Adaptive execution re-plans joins and partition counts from the sizes it observes:
it turns a join into a broadcast only when the measured side is small (static,
estimate-based broadcasting is off), splits skewed join partitions, and coalesces
small shuffle partitions. Timestamps are handled in
UTC. On a cluster, ``spark.checkpoint.dir`` must name storage all executors share.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast only what adaptive execution has measured: the planner's static
    # estimates come from compressed file sizes and are no bound on the real size.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tenantlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
