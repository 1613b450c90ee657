"""Prepares a corpus for training: toxic texts, near copies and repeated passages go, sources are mixed, texts become tokens.

Each stage takes a session, the documents left by the stage before and the folder of tables.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import byte_bpe, mixing, passages, simhash, toxicity
from weft.llm.queries import labelled_texts
from weft.session import checkpoint_root, scratch_path
from weft.sources.tables import read_table


DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")
CARRIED = "carried_columns"
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying(stage: Stage) -> Stage:
    """The stage with all columns but those of ``DOCUMENT`` out of its way, whatever their names.

    They come back under their names; one that the stage adds itself comes back as ``source_<name>``.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, sf_dir)
        packed = docs.select(*(c for c in docs.columns if c in DOCUMENT), F.struct(*(F.col(f"`{c}`") for c in others)).alias(CARRIED))
        done = stage(spark, packed, sf_dir)
        own = [c for c in done.columns if c != CARRIED]
        back = {c: F.col(CARRIED).getField(c).alias(f"source_{c}" if c in own else c) for c in others}
        if set(docs.columns) - set(others) == set(own):
            return done.select(*(back.get(c, c) for c in docs.columns))
        return done.select(*own, *back.values())

    return run_stage


def without_broken_characters(text: Column) -> Column:
    """The text without bytes that form no character; replacement characters that it held before stay."""
    # U+0001 marks both itself and those characters while the broken bytes go.
    marked = F.replace(F.replace(text, F.lit("\x01"), F.lit("\x01\x02")), F.lit("\ufffd"), F.lit("\x01\x03"))
    whole = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(whole, F.lit("\x01\x03"), F.lit("\ufffd")), F.lit("\x01\x02"), F.lit("\x01"))


@carrying
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below one half, learned from the labelled ones."""
    checkpoint_root(spark)
    labelled = labelled_texts(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.with_toxicity(docs.withColumn("_scored", F.col("text")), "_scored", labelled, score="_score")
    return scored.where("_score < 0.5").drop("_score")


@carrying
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document of the smallest doc_id from each group of near copies.

    Repeated rows count as one; rows without a doc_id cannot be named and stay.
    """
    found = simhash.near_duplicates(docs)
    first = found.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("_rows"))
    kept = docs.join(first, "doc_id", "left").select(*docs.columns, "_rows")
    return (kept.where("_rows = 1 or doc_id is null")
            .union(kept.where("_rows > 1").dropDuplicates(["doc_id", "text"])).drop("_rows"))


@carrying
def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 or more bytes that occur elsewhere too.

    A character that loses some of its bytes goes as a whole; n_chars follows the text.
    """
    cut = passages.without_repeats(docs)
    whole = F.col("kept").cast("string")
    text = F.when(F.size("removed") > 0, without_broken_characters(whole)).otherwise(whole)
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


@carrying
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their source takes them."""
    mixed = mixing.mix_sources(docs, ["doc_id"])
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(docs.columns)


@carrying
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``ids`` and their checksums in place of each text."""
    return byte_bpe.with_tokens(docs, "text", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again."""
    checkpoint_root(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
