"""Nearest known codes for codes that a code map does not hold.

The distance of two texts is the least number of characters to insert, delete or
replace. Texts at most ``RADIUS`` apart have a text in common after at most that many
characters are left out of each, so an equi-join on such shortened texts finds all
near spellings. Only codes without one are compared with every spelling of their kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.functions import norm_key

RADIUS = 2


def shortened(text: Column, most: int = RADIUS) -> Column:
    """The text and all that is left of it without up to ``most`` characters."""
    def without_one(x: Column) -> Column:
        return F.transform(F.filter(F.sequence(F.lit(0), F.length(x)), lambda i: i > 0),
                           lambda i: F.concat(F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))))
    found = F.array(text)
    for _ in range(most):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, without_one))))
    return found


def unmapped_codes(newest: DataFrame, code_map: DataFrame, columns: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Codes of the encounters that equal no spelling of their kind, with the number
    of encounters; and the spellings of every standard value."""
    spellings = code_map.select("code_kind", F.explode(F.array(F.upper("raw_value"), F.upper("standard_value"))).alias(
        "spelling"), "standard_value").distinct()
    values = newest.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("code_kind"), norm_key(column).alias("code"))
                                               for column, kind in columns.items()])).alias("v")).select("v.*")
    codes = values.where("code != ''").groupBy("code_kind", "code").agg(F.count(F.lit(1)).alias("encounters"))
    known = spellings.select("code_kind", F.col("spelling").alias("code"))
    return codes.join(known, ["code_kind", "code"], "left_anti"), spellings


def nearest_spellings(codes: DataFrame, spellings: DataFrame) -> DataFrame:
    """``codes`` (code_kind, code, ...) with every ``standard_value`` that has a
    spelling at the smallest ``distance``."""
    index = spellings.withColumn("short", F.explode(shortened(F.col("spelling"))))
    near = (codes.select("code_kind", "code", F.explode(shortened(F.col("code"))).alias("short"))
            .join(index, ["code_kind", "short"]).select("code_kind", "code", "spelling", "standard_value").distinct()
            .withColumn("distance", F.levenshtein("code", "spelling")).where(F.col("distance") <= RADIUS).drop("spelling"))
    # One row per kind, with the whole map of that kind.
    lists = spellings.groupBy("code_kind").agg(F.collect_list(F.struct("spelling", "standard_value")).alias("all"))
    measured = F.transform("all", lambda s: F.struct(F.levenshtein("code", s["spelling"]).alias("distance"),
                                                     s["standard_value"].alias("standard_value")))
    far = (codes.join(near, ["code_kind", "code"], "left_anti").join(lists, "code_kind").withColumn("all", measured)
           .withColumn("least", F.array_min("all")["distance"])
           .select("code_kind", "code", F.explode(F.filter("all", lambda s: s["distance"] == F.col("least"))).alias("s"))
           .select("code_kind", "code", "s.standard_value", "s.distance"))
    best = near.unionByName(far).groupBy("code_kind", "code", "standard_value").agg(F.min("distance").alias("distance"))
    least = F.min("distance").over(Window.partitionBy("code_kind", "code"))
    return codes.join(best.withColumn("_least", least).where("distance = _least").drop("_least"), ["code_kind", "code"])
