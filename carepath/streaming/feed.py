"""Streaming loads over the encounter feed.

The feed is read with Structured Streaming under its declared schema. Each
micro-batch is folded into the held encounter state inside ``foreachBatch``, which
keeps the fact table and, when asked for, the monthly specialty counts and the
readmission pairs. A batch publishes its changes with its batch id in one manifest
file; a replayed batch id (after a crash between the publish and Spark's commit) is
skipped, and Spark's checkpoint replays an unfinished batch, so a restart neither
loses nor repeats a batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.plans.upkeep import EncounterState
from carepath.schemas import MEDICAL_EVENTS
from carepath.sources.store import TableStore, new_version


def feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a stream of files. A folder is watched as it is; a single
    local file is read by watching its folder for that file name. Without
    ``files_per_batch`` a trigger takes every file that has arrived, so a
    catch-up run is one batch rather than one state rewrite per file."""
    reader = spark.readStream.schema(MEDICAL_EVENTS.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(
            os.path.dirname(local))
    return reader.parquet(path)


class EncounterStreamState(EncounterState):
    """``foreachBatch`` handler: an encounter state tagged with the last batch id."""

    def last_batch(self) -> int:
        tag = self.tag()
        return -1 if tag is None else int(tag)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.last_batch():
            self.apply(batch, str(batch_id))


def run_stream(spark: SparkSession, feed_path: str, handler, checkpoint: str,
               files_per_batch: int | None = None, timeout_s: float | None = None) -> None:
    """Process everything available in the feed, then stop."""
    q = (feed_stream(spark, feed_path, files_per_batch).writeStream
         .foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_s)
    if q.exception() is not None:
        raise q.exception()


# --- data-quality monitor ------------------------------------------------------

MONITOR_COUNTERS = ["row_count", "distinct_versions", "bad_admit_date", "null_physician", "late_rows"]


class QualityMonitorState:
    """Running feed-quality counts per arrival day. Repeated deliveries are
    recognised across batches through the set of (event_id, updated_at)
    pairs seen so far, kept as part of the state."""

    def __init__(self, spark: SparkSession, store: TableStore):
        self.spark, self.store = spark, store

    def last_batch(self) -> int:
        top = self.store.latest("monitor_state")
        return -1 if top is None or top["tag"] is None else int(top["tag"])

    def read(self):
        """(counters, seen pairs): the newest counters, and the union of the
        new pairs of every published batch (append-only, never rewritten)."""
        versions = self.store.published_versions("monitor_state")
        if not versions:
            return None
        paths = [f"{self.store.version_path('monitor_state', v)}/seen_delta" for v in versions]
        base = self.store.version_path("monitor_state", versions[-1])
        return self.spark.read.parquet(f"{base}/counters"), self.spark.read.parquet(*paths)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from carepath.functions import is_iso_date, parse_iso_date
        if batch_id <= self.last_batch():
            return
        b = batch.withColumn("arrival_date", F.to_date("updated_at"))
        pairs = b.select("arrival_date", "event_id", "updated_at").distinct()
        prior = self.read()
        if prior is None:
            counters = self.spark.createDataFrame(
                [], "arrival_date date, " + ", ".join(f"{c} bigint" for c in MONITOR_COUNTERS))
            new_pairs = pairs
        else:
            counters, seen = prior
            new_pairs = pairs.join(seen, ["arrival_date", "event_id", "updated_at"], "left_anti")
        version = f"{batch_id:010d}-{new_version()}"
        base = self.store.version_path("monitor_state", version)
        new_pairs.write.mode("overwrite").parquet(f"{base}/seen_delta")
        new_pairs = self.spark.read.parquet(f"{base}/seen_delta")
        admit = parse_iso_date("admit_date")
        late = admit.isNotNull() & (F.col("created_at") > F.date_add(admit, 30).cast("timestamp_ntz"))
        batch_counts = b.groupBy("arrival_date").agg(
            F.count(F.lit(1)).alias("row_count"), F.lit(0).cast("long").alias("distinct_versions"),
            F.count_if(~is_iso_date("admit_date")).alias("bad_admit_date"),
            F.count_if(F.col("physician_id").isNull()).alias("null_physician"),
            F.count_if(late).alias("late_rows"))
        new_distinct = new_pairs.groupBy("arrival_date").agg(
            F.lit(0).cast("long").alias("row_count"), F.count(F.lit(1)).alias("distinct_versions"),
            *[F.lit(0).cast("long").alias(c) for c in MONITOR_COUNTERS[2:]])
        merged = (counters.unionByName(batch_counts).unionByName(new_distinct)
                  .groupBy("arrival_date").agg(*[F.sum(c).cast("long").alias(c) for c in MONITOR_COUNTERS]))
        merged.write.mode("overwrite").parquet(f"{base}/counters")
        self.store.publish("monitor_state", version, 0, tag=str(batch_id))

    def result(self) -> DataFrame:
        counters, _ = self.read()
        return counters.select(
            "arrival_date", "row_count",
            (F.col("row_count") - F.col("distinct_versions")).alias("repeated_rows"),
            "bad_admit_date", "null_physician", "late_rows")
