"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the
folder of source tables, and returns a DataFrame, which ``run`` writes under the
shared checkpoint folder and reads back for the next stage. All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import jaccard, lines, mixing, packing, quality
from carepath.llm.text import SPACES
from carepath.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the combined quality rules accept."""
    measured = materialize(quality.measured(docs), "measured")
    return quality.judge(measured).where("kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand elsewhere already. Those of which
    no text is left are copies, and go."""
    cleaned = lines.remove_repeated_lines(docs)
    return (cleaned.where((F.col("lines_removed") == 0) | (F.btrim("text", F.lit(SPACES)) != ""))
            .withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                        .cast(docs.schema["n_chars"].dataType)).select(*docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies. Documents
    without an id, and different texts under one id, count as documents of their own."""
    first = jaccard.link_documents(docs).where("row_key = first_key").select(F.col("row_key").alias("_key")).distinct()
    return docs.withColumn("_key", jaccard.row_key()).join(first, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_sources(docs, keep=tuple(docs.columns)).where("copies > 0")
    return mixed.select(F.explode(F.sequence(F.lit(1), "copies")),
                        *[F.col(f"kept_{c}").alias(c) for c in docs.columns]).drop("col")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-copy removal", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """All stages over the ``documents`` table. With a ``target`` folder, the packed
    texts are published there as ``documents`` and their ids as ``sequences``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        before, docs = docs, materialize(stage(spark, docs, sf_dir), "corpus")
    if target:
        before.write.parquet(f"{target}/documents")
        packing.token_sequences(before, docs).write.parquet(f"{target}/sequences")
    return docs
