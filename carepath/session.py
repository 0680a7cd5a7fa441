"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and aggregations from measured shuffle
sizes: it turns joins with a small measured side into broadcasts, splits
skewed join partitions and coalesces small ones. ANSI mode makes decimal
overflow and bad casts fail instead of producing NULL. Apply these at the
cluster level or pass them to the session builder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, **overrides: str) -> SparkSession.Builder:
    """Apply the recommended settings (and any overrides) to a builder."""
    for k, v in {**RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(k, v)
    return builder
