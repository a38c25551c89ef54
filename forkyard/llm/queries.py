"""The corpus jobs as queries over a folder of tables, each of ``(spark, folder)``.

They report on every row of ``documents``, ``embeddings`` or ``pages``.  Tokenizer files are
looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkyard.llm import bit_clusters, byte_bpe, maxscore, packing, page_text, quality_model, quality_rules, sanitise
from forkyard.llm import simhash, token_counts, token_files, toxicity
from forkyard.sources.tables import new_work_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data and terms that reveal it, with counts by kind."""
    found = sanitise.find_personal_data(_documents(spark, folder))
    counts = [
        F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in sanitise.PATTERNS
    ]
    terms = F.transform("terms", lambda term: F.concat_ws(":", F.lit("term"), term["start"], term["end"]))
    listed = sanitise.listed(F.col("spans"))
    return found.select(
        F.col("id").alias("doc_id"),
        *counts,
        F.sha2(listed, 256).alias("base_sha256"),
        F.concat_ws(",", F.when(listed != "", listed), F.when(F.size("terms") > 0, F.array_join(terms, ","))).alias("spans"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' tokens to files and list what these hold: places, lengths and checksums."""
    files = new_work_folder(spark, "tokens")
    token_files.write_token_files(_documents(spark, folder), files, _tokenizer("byte_bpe_50k.json"))
    return token_files.with_checksums(token_files.read_token_files(spark, files))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 1,024 tokens."""
    pieces = packing.tokenised_pieces(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))
    return packing.pack(pieces.checkpoint())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from the weakly supervised model, and whether it is kept."""
    docs = _documents(spark, folder)
    scored = quality_model.score_quality(docs.select("doc_id", "text"), quality_model.fit_quality_model(docs))
    return scored.select("doc_id", F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).alias("kept"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the labelled documents is held out from training."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit_on(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return maxscore.top_k(vectors, F.col("vec_id") % 100 == 0)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token counts, and digests of ids and bytes."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_tokens(byte_bpe.encode_texts(_documents(spark, folder), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts under the quality rules, and whether it is kept."""
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    judged = quality_rules.judge(_documents(spark, folder))
    return judged.select("doc_id", *(F.col(f"quality.{name}").alias(name) for name in fields))


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which have over 512 tokens."""
    counted = token_counts.count_tokens(_documents(spark, folder), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's cluster among eight, its squared distance to the centroid, and the clusters' inertia."""
    found = bit_clusters.cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256")
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length."""
    return page_text.extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
