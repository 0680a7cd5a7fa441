"""Mixing document sources to target weights.

Every source gets a share of the corpus by its weight, at most ``max_epochs``
times its own size; what a capped source cannot take is shared out again by
weight. A source's documents are then ordered by exponential keys scaled by
their quality weights (weighted sampling without replacement: the better a
document, the earlier it tends to stand). The mix takes whole epochs of the
source first and fills the rest of the target in key order.

Keys come from a hash of the document, so reruns agree. The place where a
source's target is reached is found from sums over ``KEY_BANDS`` key ranges and
then inside the one range that holds it, so no task orders a whole source. The
outcome is one cut-off key per source, and every row decides by itself.

A NULL text has no words; a NULL source is a source of its own. Repeated rows
are taken or left together. A source without words has target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.llm.text import word_count
from carepath.sources.workspace import materialize

KEY_BANDS = 4096


def quality_weight(text: Column | str) -> Column:
    """Share of words among words and markup symbols, in (0, 1]."""
    n = word_count(text)
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0))
    return (n + 1) / (n + symbols + 1)


def sampling_key(*identity: Column | str, weight: Column, seed: int) -> Column:
    """Exponential variate with rate ``weight``, drawn by a hash of ``identity``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + F.lit(0.5)) / 2.0 ** 53
    return -F.log(uniform) / weight


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                   max_epochs: int = 3) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``. Sources in
    code-point order, NULL last, weigh ``weights`` in turn. The level that
    shares everything out is the highest of those found by capping the sources
    one after another, tightest first."""
    ranked = sizes.withColumn("_rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = ranked.withColumn("_weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), F.col("_rank") % len(weights) + 1)).withColumn(
        "_cap", (F.col("source_size") * max_epochs).cast("double"))
    tightest = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    rest = tightest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    capped = tightest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(capped), F.lit(0.0)))
             / F.sum("_weight").over(rest))
    return (weighed.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everything))
            .select("source", "source_size",
                    F.least("_cap", F.col("_level") * F.col("_weight")).alias("target")))


def source_cuts(keyed: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
                max_epochs: int = 3) -> DataFrame:
    """Per source: source_size, target, whole ``epochs`` and ``cut``, the largest
    key taken once more. ``keyed`` has source, size and key."""
    band = F.floor((1 - F.exp(-F.col("key"))) * KEY_BANDS)
    banded = keyed.withColumn("band", band)
    sums = materialize(banded.groupBy("source", "band").agg(F.sum("size").alias("band_size")), "mixing")
    targets = (source_targets(sums.groupBy("source").agg(F.sum("band_size").alias("source_size")),
                              weights, max_epochs)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(
                   F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    targets = materialize(targets, "mixing").withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    by_band = Window.partitionBy("source").orderBy("band")
    reached = (sums.withColumn("before", F.sum("band_size").over(by_band) - F.col("band_size"))
               .join(targets, same)
               .where("before < rest and rest <= before + band_size")
               .select(F.col("source").alias("_source"), F.col("band").alias("_band"), "before", "rest"))
    by_key = Window.partitionBy("source").orderBy("key")
    last = (banded.join(materialize(reached, "mixing"), same & (F.col("band") == F.col("_band")))
            .withColumn("upto", F.col("before") + F.sum("size").over(by_key))
            .groupBy("source", "before", "rest")
            .agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("in_band"),
                 F.min("band").alias("_b"))
            .select(F.col("source").alias("_s"), F.coalesce(
                "in_band", -F.log(F.greatest(1 - F.col("_b") / KEY_BANDS, F.lit(2.0 ** -53)))).alias("cut")))
    return targets.join(last, F.col("_source").eqNullSafe(F.col("_s")), "left").select(
        "_source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1.0)).alias("cut"))


def mix_sources(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", weights: tuple[float, ...] = (1, 2, 3),
                max_epochs: int = 3, seed: int = 7, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every document with its size in words, its source's ``source_size`` and
    ``target``, and how many ``copies`` the mix takes. ``keep`` names further
    columns to carry along."""
    keyed = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(text).alias("size"),
        sampling_key(doc_id, text, weight=quality_weight(text), seed=seed).alias("key"),
        *[F.col(c).alias(f"kept_{c}") for c in keep])
    narrow = materialize(keyed.select("doc_id", "source", "size", "key"), "mixing")
    cuts = materialize(source_cuts(narrow, weights, max_epochs), "mixing")
    return ((keyed if keep else narrow).join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("epochs") + (F.col("key") <= F.col("cut")).cast("int")).cast("int").alias("copies"),
                    *[F.col(f"kept_{c}").alias(f"kept_{c}") for c in keep]))
