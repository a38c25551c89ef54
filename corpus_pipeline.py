"""Prepares a corpus for training: clean, de-duplicate, sanitise, pack.

``run(spark, folder)`` reads ``documents`` in the folder and applies the stages in
order.  Each is written as Parquet in the session's shared folder and read again
before the next, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkyard.llm import packing, quality_model, quality_rules, sanitise, simhash
from forkyard.sources.tables import new_work_folder


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_low_scores(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weakly supervised model finds more likely good than bad."""
    scored = quality_model.score_quality(docs, quality_model.fit_quality_model(docs))
    return scored.where(F.col("quality_score") >= 0.5).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group, the first in the order of the files.

    Rows are told apart by their places in the files, so repeated and missing ids do no harm.
    """
    rows = docs.withColumn("row_number_in_files", F.monotonically_increasing_id())
    groups = simhash.near_duplicates(rows.select(F.col("row_number_in_files").alias("doc_id"), "text"))
    others = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("row_number_in_files"))
    return rows.join(others, "row_number_in_files", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it masked."""
    clean = sanitise.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.tokenised_pieces(docs, tokenizer).checkpoint())


STAGES = [
    ("quality rules", drop_poor_text),
    ("quality classifier", drop_low_scores),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
