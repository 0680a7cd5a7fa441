"""Differences between two versions of a table.

Tables that are mostly equal need not be joined whole: given a division into parts,
both versions are first reduced to a row count and a checksum for each part, and
only rows of parts that differ are compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _checksums(rows: DataFrame, columns: list[str], part: Column) -> DataFrame:
    """A hash skips NULL, so which columns hold it is hashed too."""
    missing = F.concat(*[F.isnull(c).cast("string") for c in columns])
    return rows.groupBy(part.alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*columns, missing)).alias("sum"))


def _differing_parts(before: DataFrame, after: DataFrame, columns: list[str], part: Column) -> DataFrame:
    old, new = _checksums(before, columns, part).alias("old"), _checksums(after, columns, part).alias("new")
    equal = F.col("old.n").eqNullSafe(F.col("new.n")) & F.col("old.sum").eqNullSafe(F.col("new.sum"))
    return old.join(new, F.col("old.part").eqNullSafe(F.col("new.part")), "full").where(~equal).select(
        F.coalesce("old.part", "new.part").alias("_part"))


def differences(before: DataFrame, after: DataFrame, key: tuple[str, ...], ignore: tuple[str, ...] = (),
                part: Column | None = None) -> DataFrame:
    """One row per key that differs: the key, ``change`` (added, removed or
    changed), ``changed_columns`` in the order of ``after`` (NULL unless changed),
    and both rows as ``before`` and ``after``. NULL equals NULL. ``key`` is unique
    in both versions; ``part`` is computed from it and has a bounded number of values,
    since those that differ are broadcast."""
    columns = [c for c in after.columns if c not in ignore]
    if part is not None:
        parts = _differing_parts(before, after, columns, part)
        before, after = (df.join(F.broadcast(parts), part.eqNullSafe(F.col("_part")), "left_semi") for df in (before, after))
    old = before.select(F.struct(*columns).alias("before"))
    new = after.select(F.struct(*columns).alias("after"))
    same_key = [F.col(f"before.{k}").eqNullSafe(F.col(f"after.{k}")) for k in key]
    condition = same_key[0]
    for other in same_key[1:]:
        condition = condition & other
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in columns if c not in key]))
    change = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed").otherwise("changed")
    return (old.join(new, condition, "full").withColumn("change", change)
            .withColumn("changed_columns", F.when(F.col("change") == "changed", changed))
            .where("change != 'changed' or size(changed_columns) > 0")
            .select(*[F.coalesce(f"before.{k}", f"after.{k}").alias(k) for k in key], "change", "changed_columns",
                    "before", "after"))
