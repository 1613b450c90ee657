"""A bounded sample of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` of up to ``per_class`` different texts labelled 0 and as many labelled 1.

    ``docs`` holds ``doc_id, text`` and ``labels`` holds ``doc_id`` and the label. Texts are chosen by
    hash, so copies count as one and the choice is the same in every run. Only ids and hashes are
    shuffled; the texts follow for the chosen ids, which are few enough to broadcast. Where labels
    contradict each other 1 wins; other labels, null texts and null ids are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("_label"))
    hashed = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    texts = (hashed.select("doc_id", "_hash").join(known, "doc_id").groupBy("_hash")
             .agg(F.max("_label").alias("_label"), F.min("doc_id").alias("doc_id")))
    chosen = [texts.where(F.col("_label") == c).orderBy("_hash").limit(per_class) for c in (0, 1)]
    return (hashed.join(F.broadcast(chosen[0].union(chosen[1])), ["doc_id", "_hash"]).dropDuplicates(["_hash"])
            .select("text", F.col("_label").alias(label)))
