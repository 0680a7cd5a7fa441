"""Where jobs put intermediate and published tables.

Everything a job writes goes under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that
survives the loss of any executor. A local session without one gets a fresh
temporary folder; a cluster session without one is an error, because a
machine-local folder would not be visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carepath-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str = "stage"):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back: cuts the lineage (a lost executor recomputes nothing before this
    point) and freezes non-deterministic columns, at the cost of one
    columnar write."""
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
