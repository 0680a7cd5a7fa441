"""Fixed names for the stored tables, so that analysts can query them in SQL.

A name is a view over all versions of a table that shows the one which the store's
manifest published last. The names of all reporting tables therefore switch to new
versions in one step, when a refresh publishes its release. Source names are views
over the source tables as they are stored; nothing is copied.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.plans.loads import REPORTING_TABLES
from carepath.schemas import SOURCE_TABLES, TableSpec
from carepath.sources.store import TableStore
from carepath.sources.tables import source_path


def _newest_version(store: TableStore, spec: TableSpec) -> str:
    """A query for the published version. Columns are cast to their declared types,
    since those of partition folders are read from folder names."""
    columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema.fields)
    if store.row_count(spec.name) == 0 and spec.name == "specialty_counts":  # no months, no files
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in spec.schema.fields)
        return f"SELECT {nulls} WHERE false"
    return (f"SELECT {columns} FROM parquet.`{store.root}/{spec.name}` WHERE v = (SELECT max_by(version, published_at) "
            f"FROM json.`{store.manifest_path}` WHERE table_name = '{spec.name}')")


def data_dictionary(tables: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """One row per column of every (schema, table): its place, the table's rows and
    the rows without a value. Each table is read once."""
    parts = []
    for (schema, name), df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
        entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("column_position"),
                            (F.col("rows") - F.col(f"c{i}")).alias("null_count")) for i, c in enumerate(df.columns)]
        parts.append(counts.select("rows", F.explode(F.array(*entries)).alias("e")).select(
            F.lit(schema).alias("table_schema"), F.lit(name).alias("table_name"), "e.column_name", "e.column_position",
            F.col("rows").alias("row_count"), "e.null_count"))
    return reduce(DataFrame.unionByName, parts)


def publish_names(store: TableStore, root: str, source_schema: str = "source",
                  analytics_schema: str = "analytics") -> DataFrame:
    """Point the names of both schemas at the source tables under ``root`` and the
    reporting tables of ``store``. Returns the data dictionary, read by name."""
    spark = store.spark
    queries = {(source_schema, name): f"SELECT * FROM parquet.`{source_path(root, name)}`" for name in SOURCE_TABLES}
    queries |= {(analytics_schema, t.name): _newest_version(store, t) for t in REPORTING_TABLES}
    for schema in (source_schema, analytics_schema):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}` LOCATION '{store.root}/_{schema}.db'")
    for (schema, name), query in queries.items():
        spark.sql(f"CREATE OR REPLACE VIEW `{schema}`.`{name}` AS {query}")
    return data_dictionary({(schema, name): spark.table(f"`{schema}`.`{name}`") for schema, name in queries})
