"""The stages in a row over a small table."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from carepath.llm import tokens


def test_stages_in_a_row(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = before = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, docs, root), "stage")
        assert after.dtypes == before.dtypes and after.count() > 0, name
        assert after.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = after
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_and_empty_tables(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, "").count() >= 0


def test_published_sequences_hold_the_published_texts(spark, data_dir, scratch):
    places = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/corpus")
    sequences = spark.read.parquet(f"{scratch}/corpus/sequences")
    assert sequences.count() == places.select("sequence_id").distinct().count()
    whole = places.groupBy("doc_id").agg(F.count("*").alias("n")).where("n = 1").select("doc_id")
    place = places.join(whole, "doc_id").orderBy(F.desc("length")).first()
    row = sequences.where(F.col("sequence_id") == place["sequence_id"]).first()
    ids = np.frombuffer(row["ids"], "<u4")[place["offset"]:place["offset"] + place["length"]]
    text = spark.read.parquet(f"{scratch}/corpus/documents").where(F.col("doc_id") == place["doc_id"]).first()["text"]
    assert Tokenizer.from_file(tokens.default_tokenizer()).decode(ids[:-1].tolist(), skip_special_tokens=False) == text
