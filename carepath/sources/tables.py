"""Typed scans of the source tables.

Each source is read under its declared schema rather than an inferred one, so
a feed that drifts fails at the scan instead of producing odd columns later.
Tables live as ``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepath.schemas import ALL_SOURCES, SOURCE_TABLES


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table under its declared schema."""
    spec = ALL_SOURCES[name]
    return spark.read.schema(spec.schema).parquet(source_path(root, name))


def read_sources(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    """Read the five load sources (or the named ones) as a name -> DataFrame map."""
    return {n: read_source(spark, root, n) for n in (names or SOURCE_TABLES)}
