"""Dense surrogate keys numbered 1..n in a stated order, without a
single-partition window.

Rows are range-partitioned and sorted on the ordering columns; each row's
position inside its partition comes from ``monotonically_increasing_id``.
The tagged rows are written to the session's shared checkpoint folder,
so the partition tags cannot change between the two uses below (adaptive
execution may coalesce partitions differently in different plans) and a
lost executor does not recompute them. A table with one row per partition
then supplies the running offsets. The ordering columns must form a unique
key, so the numbering is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.sources.workspace import materialize


def with_dense_id(df: DataFrame, order_cols: list[str], id_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = materialize(df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)),
                         "dense-ids")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_off"))
    out = (tagged.join(F.broadcast(offsets), "_part", "left")
           .withColumn(id_col, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos") + 1))
    return out.select(id_col, *[c for c in df.columns if c != id_col])
