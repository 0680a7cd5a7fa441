"""Appending rows to a typed table and registering tables in the catalog.

``append_rows`` is the INSERT of the source model: rows are matched to the
declared columns by name, columns the writer leaves out get their declared
default (or NULL), ISO date text becomes a date, and every value is cast to
its declared type with ANSI casts, so a numeric overflow fails the write
instead of becoming NULL. ``type_violations`` lists the values that would
fail, and over-long strings, without failing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions import parse_iso_date, timestamp_literal
from carepath.schemas import ALL_SOURCES, TableSpec
from carepath.sources.tables import source_path


def _default(value, dtype: T.DataType, now: dt.datetime) -> F.Column:
    if value == "now":
        return timestamp_literal(now).cast(dtype)
    return F.lit(value).cast(dtype)


def conform(df: DataFrame, spec: TableSpec, now: dt.datetime | None = None) -> DataFrame:
    """Rows of ``df`` in the declared column order and types. Omitted columns
    take their default; a column given as NULL stays NULL."""
    now = now or dt.datetime.now().replace(microsecond=0)
    given = set(df.columns)
    extra = given - set(spec.columns)
    if extra:
        raise ValueError(f"{spec.name} has no columns {sorted(extra)}")
    cols = []
    for f in spec.schema.fields:
        if f.name not in given:
            v = spec.defaults.get(f.name)
            cols.append((_default(v, f.dataType, now) if v is not None
                         else F.lit(None).cast(f.dataType)).alias(f.name))
        elif isinstance(f.dataType, T.DateType) and isinstance(df.schema[f.name].dataType, T.StringType):
            cols.append(parse_iso_date(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def type_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per declared column, values that do not fit its type or length:
    (column_name, bad_values)."""
    aggs = []
    for f in spec.schema.fields:
        if f.name not in df.columns:
            continue
        c = F.col(f.name)
        bad = c.isNotNull() & c.try_cast(f.dataType).isNull() if not isinstance(
            f.dataType, T.StringType) else F.lit(False)
        if f.name in spec.lengths:
            bad = bad | (F.length(c.cast("string")) > spec.lengths[f.name])
        aggs.append(F.count_if(bad).alias(f.name))
    wide = df.agg(*aggs)
    names = [f.name for f in spec.schema.fields if f.name in df.columns]
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.select(F.expr(f"stack({len(names)}, {stack}) as (column_name, bad_values)"))


def append_rows(spark: SparkSession, df: DataFrame, root: str, table: str,
                now: dt.datetime | None = None) -> int:
    """Append ``df`` to the source table ``table`` under ``root``; returns
    the rows appended (observed during the write)."""
    from pyspark.sql import Observation
    spec = ALL_SOURCES[table]
    obs = Observation(f"append_{table}")
    conform(df, spec, now).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
        "append").parquet(source_path(root, table))
    return int(obs.get["rows"])


def _column_ddl(spec: TableSpec) -> str:
    """Column definitions with their defaults, which Spark fills in when an INSERT
    leaves a column out; an explicit NULL stays NULL."""
    def default(name: str) -> str:
        value = spec.defaults.get(name)
        return "" if value is None else " DEFAULT current_timestamp()" if value == "now" else f" DEFAULT {str(value).lower()}"
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}{default(f.name)}" for f in spec.schema.fields)


def register_layers(spark: SparkSession, source_root: str, analytics_root: str | None = None,
                    source_db: str = "source", analytics_db: str = "analytics",
                    catalog_root: str | None = None) -> None:
    """Register the source tables as typed external tables in a ``source``
    database, and create an ``analytics`` database for published tables, so
    users can write ``spark.table('source.medical_events')`` and ``INSERT INTO``
    them with declared defaults for the columns they leave out. Databases go
    under ``catalog_root`` when given, else the session's warehouse folder."""
    src_loc = f" LOCATION '{catalog_root}/{source_db}.db'" if catalog_root else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {source_db}{src_loc}")
    loc = f" LOCATION '{analytics_root}'" if analytics_root else (
        f" LOCATION '{catalog_root}/{analytics_db}.db'" if catalog_root else "")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {analytics_db}{loc}")
    for name, spec in ALL_SOURCES.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {source_db}.{name} ({_column_ddl(spec)}) USING parquet "
                  f"LOCATION '{source_path(source_root, name)}'")
