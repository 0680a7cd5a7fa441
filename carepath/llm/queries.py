"""The text operators applied to whole tables of a folder: each function takes
the session and the folder that holds the tables, and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.llm import alignment, exact, jaccard, language, lines, mixing, packing, quality, tokenfile, vectors, warc
from carepath.sources.workspace import materialize, run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page as a WARC record and lists the records read back."""
    path = warc.write_archive(_table(spark, root, "pages"), run_dir(spark, "warc"))
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and the combined verdict on every document."""
    measured = quality.measured(_table(spark, root, "documents")).select("doc_id", *quality.MEASURES)
    return quality.judge(materialize(measured, "quality"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"))


def token_file(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's ids to a token file and lists what it holds."""
    path = tokenfile.write_token_file(_table(spark, root, "documents"), run_dir(spark, "ids"))
    return tokenfile.read_token_file(spark, path)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by prototypes learned from three quarters
    of them; the remaining quarter is marked as held out."""
    documents = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    prototypes = language.learn_prototypes(documents.where(~held_out))
    return language.predict_languages(documents, prototypes, "doc_id", "text", held_out.alias("held_out"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of nearly equal embeddings with the same label."""
    return vectors.link_vectors(_table(spark, root, "embeddings"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose five-word shingles mostly agree."""
    return jaccard.link_documents(_table(spark, root, "documents"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that stand elsewhere in the corpus."""
    return lines.remove_repeated_lines(_table(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    return alignment.align_documents(_table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of those with its text."""
    return exact.find_duplicates(_table(spark, root, "documents"))
