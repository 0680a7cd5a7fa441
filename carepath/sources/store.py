"""A folder of published tables with atomic replacement.

Each write goes to a new version folder ``<root>/<table>/v=<version>``. Versions
become visible when a row naming them is appended to the store's manifest. A
``Release`` holds new versions of several tables and publishes them in one
manifest file, so readers see all of them or none. A failed or half-written load
never replaces a table, and a rerun simply publishes other versions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

MANIFEST_SCHEMA = "table_name string, version string, row_count long, published_at string, tag string"


class LoadRejected(RuntimeError):
    """A load failed its checks; the previously published tables are unchanged."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}"

    def write_version(self, table: str, df: DataFrame, version: str | None = None,
                      partition_by: list[str] | None = None,
                      metrics: list | None = None) -> tuple[str, str, dict]:
        """Write ``df`` as a new, unpublished version. Returns (version, path,
        observed metrics); the row count is observed during the write, so it
        costs no second scan."""
        version = version or new_version()
        path = self.version_path(table, version)
        obs = Observation(f"{table}_{version}".replace("-", "_"))
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), *(metrics or []))
        w = observed.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return version, path, dict(obs.get)

    def publish_all(self, version: str, row_counts: dict[str, int], tag: str | None = None) -> None:
        """Make ``version`` of all named tables visible at once. The manifest
        grows by one file, which appears whole or not at all."""
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        rows = [(table, version, int(n), now, tag) for table, n in row_counts.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").json(self.manifest_path)

    def publish(self, table: str, version: str, row_count: int, tag: str | None = None) -> None:
        self.publish_all(version, {table: row_count}, tag)

    def _manifest(self) -> DataFrame:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.manifest_path)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self.manifest_path)

    def _history(self, table: str) -> list[Row]:
        """Manifest rows of ``table``, oldest first: one per publish, so few."""
        return self._manifest().where(F.col("table_name") == table).orderBy("published_at", "version").collect()

    def part_paths(self, table: str) -> dict[int, str]:
        """For a table stored in parts, the folder of each part's newest version.
        Parts without rows have none."""
        named = F.col("table_name").startswith(f"{table}/part=")
        newest = self._manifest().where(named).groupBy("table_name").agg(
            F.max_by(F.struct("version", "row_count"), F.struct("published_at", "version")).alias("newest"))
        parts = {int(r["table_name"].rpartition("=")[2]): r["newest"] for r in newest.collect()}
        return {p: f"{self.version_path(table, r['version'])}/part={p}" for p, r in parts.items() if r["row_count"]}

    def read_parts(self, table: str, schema: str, parts: list[int] | None = None) -> DataFrame:
        """The newest versions of the listed parts, or of all."""
        return _read_folders(self.spark, self.part_paths(table), schema, parts)

    def latest(self, table: str) -> Row | None:
        """The newest manifest row of ``table``, or None before the first publish."""
        rows = self._history(table)
        return rows[-1] if rows else None

    def current(self, table: str) -> tuple[str, int] | None:
        top = self.latest(table)
        return (top["version"], top["row_count"]) if top else None

    def published_versions(self, table: str) -> list[str]:
        """Every version ever published for ``table``, oldest first."""
        return [r["version"] for r in self._history(table)]

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def current_path(self, table: str) -> str:
        cur = self.current(table)
        if cur is None:
            raise FileNotFoundError(f"table {table} has no published version under {self.root}")
        return self.version_path(table, cur[0])

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.current_path(table))

    def read_appended(self, table: str) -> DataFrame:
        """A table whose versions each hold only the rows that they add."""
        return self.spark.read.parquet(*[self.version_path(table, v) for v in self.published_versions(table)])

    def row_count(self, table: str) -> int:
        cur = self.current(table)
        return 0 if cur is None else cur[1]


class Release:
    """New versions of tables that nobody sees before ``publish``. Steps of a
    load read what earlier steps of it wrote."""

    def __init__(self, store: TableStore):
        self.store, self.version = store, new_version()
        self.rows: dict[str, int] = {}

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None,
              metrics: list | None = None) -> dict:
        observed = self.store.write_version(table, df, self.version, partition_by, metrics)[2]
        self.rows[table] = int(observed["rows"])
        return observed

    def path(self, table: str) -> str:
        return self.store.version_path(table, self.version) if table in self.rows else self.store.current_path(table)

    def read(self, table: str) -> DataFrame:
        return self.store.spark.read.parquet(self.path(table))

    def write_parts(self, table: str, df: DataFrame, parts: list[int]) -> None:
        """Write the listed parts of a table, by the column ``part`` of ``df``, whose
        rows should be together by part, or every task writes a file for each. The
        other parts keep their files. A part without rows becomes empty."""
        path = self.store.version_path(table, self.version)
        df.write.partitionBy("part").parquet(path)
        sizes = self.store.spark.read.schema(df.schema).parquet(path).groupBy("part").count().collect()
        self.rows |= {f"{table}/part={p}": 0 for p in parts} | {f"{table}/part={r['part']}": r["count"] for r in sizes}

    def read_parts(self, table: str, schema: str) -> DataFrame:
        """All parts, those of this release in their new version."""
        paths, own = self.store.part_paths(table), f"{table}/part="
        for name, rows in self.rows.items():
            if name.startswith(own):
                part = int(name[len(own):])
                paths.pop(part, None)
                if rows:
                    paths[part] = f"{self.store.version_path(table, self.version)}/part={part}"
        return _read_folders(self.store.spark, paths, schema)

    def publish(self, tag: str | None = None) -> dict[str, int]:
        """Show all tables written. Returns their numbers of rows."""
        self.store.publish_all(self.version, self.rows, tag)
        return self.rows


def _read_folders(spark: SparkSession, paths: dict[int, str], schema: str, parts: list[int] | None = None) -> DataFrame:
    chosen = [path for part, path in paths.items() if parts is None or part in parts]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"
