"""Turn the documents of a table folder into packed training sequences.

Each stage takes the session, the documents that the stage before left, and
the folder of the tables, and returns what it leaves. ``run`` writes every
result to the shared folder and reads it back, so a lost executor never costs
more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import decontaminate, near, packing, repeats, toxicity
from roadlens.session import shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    model = toxicity.learn(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; those without an id stay."""
    copies = near.link_near(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = decontaminate.find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(F.size("hit_starts") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    vocabulary = packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.cut_documents(docs, vocabulary, with_ids=False))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
