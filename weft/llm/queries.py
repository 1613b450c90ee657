"""The operators of this package applied to a folder of tables.

Each function takes a session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import byte_bpe, collocations, line_quality, mixing, neighbours, passages, simhash, text_model, toxicity, vector_links
from weft.llm.labels import labelled_sample
from weft.session import checkpoint_root
from weft.sources.tables import read_table


def fold(doc_id: str = "doc_id") -> Column:
    """Which of five folds a document is in, by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by fingerprints two bits apart at most."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every document's byte-level BPE tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return byte_bpe.with_tokens(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                                keep_ids=False)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of up to 4000 documents of either label outside the held-out fold."""
    return labelled_sample(docs, labels.where(fold() != 0), "toxic", 4000)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document."""
    checkpoint_root(spark)
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labelled = labelled_texts(docs, read_table(spark, sf_dir, "labels"))
    return (toxicity.with_toxicity(docs, "text", labelled)
            .select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mix takes."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: documents without passages of 200 repeated bytes."""
    found = passages.without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: vectors of one label linked at a cosine of 0.93 or more."""
    rows = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    return vector_links.near_duplicate_vectors(rows).withColumnRenamed("id", "vec_id")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 5 nearest vectors of every fiftieth one."""
    rows = read_table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(rows, rows.where("id % 50 = 0")).withColumnRenamed("id", "vec_id")


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every document."""
    held_out = F.coalesce(fold() == 1, F.lit(False))
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    return text_model.score_texts(docs).drop("train")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the 2000 best phrases of each language."""
    return collocations.top_collocations(read_table(spark, sf_dir, "documents"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id``, measures of repetition and length, and ``base_failed, kept`` for every document.

    The line field learns from up to 2000 documents of either label outside the held-out fold.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(fold() != 0)
    return line_quality.with_quality(docs, "text", line_quality.train(labelled_sample(docs, labels, "quality", 2000)))
