"""Join building blocks.

``lookup_join`` enriches a large fact table from a dimension keyed uniquely
by ``key``. A dimension whose row count is checked to be under a limit is
broadcast, so the facts never shuffle and a hot key costs nothing. A larger
dimension is joined by shuffle, and fact keys that hold very many rows are
salted: their fact rows are spread over ``salt_buckets`` tasks and their
dimension row is copied to each. Each task holds its share of the dimension in a
hash table, so the facts are not sorted. The hot-key set is bounded by
rows / ``hot_key_rows``, which proves the size of what is broadcast.

``band_pairs`` finds ordered pairs of one patient's stays whose second
admission falls 1..window days after the first discharge, as an equi-join
on (patient, day bucket) instead of comparing every pair of a patient.
``overlap_pairs`` does the same for stays that overlap. Both divide the work by
the pairs that a bucket can yield, counted beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.operators.membership import likely_members

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_HOT_KEY_ROWS = 5_000_000
DEFAULT_SALT_BUCKETS = 64
#: Pairs of rows that one join task may have to compare for a single key.
DEFAULT_MOST_PAIRS = 50_000_000
KEY_GROUPS = 65_536
#: Days of admissions that ``band_pairs`` joins together: with several windows in one
#: bucket, few discharges have to be copied to a second one.
BAND_BUCKET_DAYS = 120


def broadcast_if_small(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Hint a broadcast when the dimension is checked to hold at most
    ``max_rows`` rows. Counting a table scan reads only file footers."""
    n = dim.count()
    return (F.broadcast(dim), True) if n <= max_rows else (dim, False)


def key_group(*keys: str) -> Column:
    """One of ``KEY_GROUPS`` groups of keys. Counting groups first shuffles few rows;
    only keys of groups with many rows need to be counted one by one."""
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int")


def frequent_keys(rows: DataFrame, key: str, least: int) -> DataFrame:
    """The keys that ``least`` rows or more have."""
    keys = rows.where(F.col(key).isNotNull()).select(key, key_group(key).alias("_group"))
    groups = keys.groupBy("_group").count().where(F.col("count") >= least).select("_group")
    return (keys.join(F.broadcast(groups), "_group", "left_semi").groupBy(key).count()
            .where(F.col("count") >= least).select(key))


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, *,
                salt_by: str | None = None,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
                salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Left join ``facts`` to ``dim`` on ``key`` (unique in ``dim``)."""
    small, is_small = broadcast_if_small(dim, max_broadcast_rows)
    if is_small:
        return facts.join(small, key, "left")
    hot = frequent_keys(facts, key, hot_key_rows).withColumn("_hot", F.lit(True))
    salt_src = F.xxhash64(F.col(salt_by)) if salt_by else F.xxhash64(*facts.columns)
    f = (facts.join(F.broadcast(hot), key, "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.pmod(salt_src, F.lit(salt_buckets)))
                     .otherwise(F.lit(0)).cast("int"))
         .drop("_hot"))
    d = (dim.join(F.broadcast(hot), key, "left")
         .withColumn("_salt", F.explode(
             F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
             .otherwise(F.array(F.lit(0)))))
         .drop("_hot"))
    return f.join(d.hint("shuffle_hash"), [key, "_salt"], "left").drop("_salt")


def split_by_pairs(left: DataFrame, right: DataFrame, keys: list[str], right_id: str,
                   most_pairs: int = DEFAULT_MOST_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Both sides of an equi-join on ``keys`` with a column ``_split`` to join on as
    well. A key whose rows make more than ``most_pairs`` pairs is divided: its right
    rows are dealt out and its left rows copied to every division."""
    pairs = F.col("count").cast("double") * F.col("_right")

    def sizes(a: DataFrame, b: DataFrame, *by: str) -> DataFrame:
        return a.groupBy(*by).count().join(b.groupBy(*by).agg(F.count(F.lit(1)).alias("_right")), [*by]).where(
            pairs > most_pairs)

    a, b = (side.select(*keys, key_group(*keys).alias("_group")) for side in (left, right))
    groups = F.broadcast(sizes(a, b, "_group").select("_group"))
    a, b = (side.join(groups, "_group", "left_semi") for side in (a, b))
    large = F.broadcast(sizes(a, b, *keys).select(
        *keys, F.least(F.ceil(pairs / most_pairs), F.col("_right")).cast("int").alias("_splits")))
    splits = F.coalesce("_splits", F.lit(1))
    copied = left.join(large, keys, "left").withColumn("_split", F.explode(F.sequence(F.lit(0), splits - 1)))
    dealt = right.join(large, keys, "left").withColumn("_split", F.pmod(F.xxhash64(right_id), splits).cast("int"))
    return copied.drop("_splits"), dealt.drop("_splits")


def band_pairs(initial: DataFrame, readmit: DataFrame, *, window_days: int,
               end_col: str = "initial_discharge", start_col: str = "readmit_date",
               key: str = "patient_id", id_col: str = "readmit_event_id",
               most_pairs: int = DEFAULT_MOST_PAIRS, few: str = "") -> DataFrame:
    """Pairs (I, R) with the same key and 1 <= R.start - I.end <= window_days.
    ``few`` names the side, initial or readmit, that has far fewer rows: then those
    of the other side that are near none of them are left out before the shuffle.

    Start dates are bucketed into ``BAND_BUCKET_DAYS``-day buckets, or longer
    ones for a longer window; each end date looks only at the (at most two)
    buckets that can hold a match, so the join compares stays that are close in
    time, not all stays of a patient.
    """
    w = int(window_days)
    days = max(w, BAND_BUCKET_DAYS)
    lo = F.floor((F.unix_date(F.col(end_col)) + 1) / days)
    hi = F.floor((F.unix_date(F.col(end_col)) + w) / days)
    i = initial.where(F.col(end_col).isNotNull()).withColumn("_b", F.explode(F.sequence(lo, hi)))
    r = readmit.withColumn("_b", F.floor(F.unix_date(F.col(start_col)) / days))
    near = F.xxhash64(key, "_b").alias("_near")
    if few == "initial":
        r = likely_members(r.select("*", near), "_near", i.select(near)).drop("_near")
    elif few == "readmit":
        i = likely_members(i.select("*", near), "_near", r.select(near)).drop("_near")
    i, r = split_by_pairs(i, r, [key, "_b"], id_col, most_pairs)
    gap = F.datediff(F.col(start_col), F.col(end_col))
    return (i.join(r, [key, "_b", "_split"], "inner")
            .where((gap >= 1) & (gap <= w))
            .drop("_b", "_split")
            .withColumn("days_to_readmit", gap))


def overlap_pairs(stays: DataFrame, *, bucket_days: int = 30, key: str = "patient_id",
                  id_col: str = "event_id", start: str = "admit_date",
                  end: str = "discharge_date", most_pairs: int = DEFAULT_MOST_PAIRS) -> DataFrame:
    """Pairs of one key's stays whose half-open day ranges [start, end)
    overlap, each pair once with the lower id first.

    Every stay is copied to each ``bucket_days``-day bucket it covers; two
    overlapping stays share the bucket holding the later of their starts,
    and the pair is reported only there, so no pair is produced twice.
    """
    w = int(bucket_days)
    s = stays.where(F.col(end) > F.col(start))
    s = s.withColumn("_b", F.explode(F.sequence(
        F.floor(F.unix_date(F.col(start)) / w),
        F.floor((F.unix_date(F.col(end)) - 1) / w))))
    a = s.select(key, "_b", F.col(id_col).alias("_a_id"), F.col(start).alias("_a_s"),
                 F.col(end).alias("_a_e"))
    b = s.select(key, "_b", F.col(id_col).alias("_b_id"), F.col(start).alias("_b_s"),
                 F.col(end).alias("_b_e"))
    later_start = F.greatest("_a_s", "_b_s")
    a, b = split_by_pairs(a, b, [key, "_b"], "_b_id", most_pairs)
    return (a.join(b, [key, "_b", "_split"], "inner")
            .where((F.col("_a_id") < F.col("_b_id"))
                   & (F.col("_a_s") < F.col("_b_e")) & (F.col("_b_s") < F.col("_a_e"))
                   & (F.floor(F.unix_date(later_start) / w) == F.col("_b")))
            .select(key, F.col("_a_id").alias("first_event_id"),
                    F.col("_b_id").alias("second_event_id"),
                    F.datediff(F.least("_a_e", "_b_e"), later_start).alias("overlap_days")))
