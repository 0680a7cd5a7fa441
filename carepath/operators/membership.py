"""Thinning a table before it is shuffled for a join.

The keys of the other side are marked in a bitmap of fixed size, which is
broadcast and tested where the table is read. Rows without a partner mostly fall
away before the shuffle; a few stay by chance, so the join itself still follows.
With more keys than the bitmap has places it filters less, never wrongly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A bitmap row covers 32768 places in 4 KB; so many rows make 4 MB at most.
BITMAP_ROWS = 1024
_PLACES = 32768


def with_likely_member(table: DataFrame, key: str, members: DataFrame, bitmap_rows: int = BITMAP_ROWS) -> DataFrame:
    """``table`` with ``likely_member``: whether ``key`` may be in the first column of
    ``members``. Where it is false, the key is certainly not there."""
    place = F.pmod(F.xxhash64(key), F.lit(bitmap_rows * _PLACES))
    member_place = F.pmod(F.xxhash64(members.columns[0]), F.lit(bitmap_rows * _PLACES)) + 1
    bitmap = members.select(F.bitmap_bucket_number(member_place).alias("_bucket"),
                            F.bitmap_bit_position(member_place).alias("_bit")).groupBy("_bucket").agg(
        F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_place") % _PLACES / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("_place") % 8).cast("int")) == 1
    return (table.withColumn("_place", place)
            .join(F.broadcast(bitmap), F.floor(F.col("_place") / _PLACES) + 1 == F.col("_bucket"), "left")
            .select(*table.columns, F.coalesce(marked, F.lit(False)).alias("likely_member")))


def likely_members(table: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Rows of ``table`` whose ``key`` may be in the first column of ``members``."""
    return with_likely_member(table, key, members).where("likely_member").drop("likely_member")
