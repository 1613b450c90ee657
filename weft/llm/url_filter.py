"""Blocking of URLs by rules and, where none fits, by a classifier of host and path."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.llm.batches import replace_column

SLOTS = 1 << 18
GRAMS = (3, 4, 5)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def slots(host: str, path: str) -> np.ndarray:
    """Hash slots of the character n-grams of host and path, each slot once."""
    found = {zlib.crc32(f"{mark}{text[i:i + n]}".encode("utf-8", "surrogatepass")) % SLOTS
             for mark, text in (("h", f".{host}."), ("p", f"{path} ")) for n in GRAMS for i in range(len(text) - n + 1)}
    return np.fromiter(found, np.int64, len(found))


def train(labelled: DataFrame, max_rows: int = 2000, passes: int = 20) -> np.ndarray:
    """Weights of a logistic regression over ``labelled(url, blocked)``; the last one is the intercept.

    At most ``max_rows`` different URLs are used, chosen by hash. Rows without a URL or label are
    left out. Without any row the weights judge every URL as allowed.
    """
    rows = (labelled.where("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").alias("blocked"))
            .orderBy(F.xxhash64("url"), "url").limit(max_rows)
            .select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("int")).collect())
    weights = np.zeros(SLOTS + 1)
    if not rows:
        weights[-1] = -1.0
        return weights
    seen = [(slots(r["host"], r["path"]), r["blocked"]) for r in rows]
    pace = np.full(SLOTS + 1, 1e-6)
    for _ in range(passes):
        for at, label in seen:
            at = np.append(at, SLOTS)
            slope = 1 / (1 + np.exp(-np.clip(weights[at].sum(), -30, 30))) - label
            pace[at] += slope * slope
            weights[at] -= 0.1 * slope / np.sqrt(pace[at])
    return weights


def judge(pages: DataFrame, url: str, rules: DataFrame, weights: np.ndarray) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict`` in place of the URL; verdict is allow or block.

    ``rules(host, path, verdict)`` fit a host with all its subdomains where the path starts with
    the rule's; the longest one wins. Only URLs without a rule are left to the classifier. A null
    URL, or one without ``://``, has an empty host and path. Columns of the same names are replaced.
    """
    spark = pages.sparkSession
    pages = pages.drop(*({"host", "path", "rule", "verdict", "_p"} - {url}))
    sent = spark.sparkContext.broadcast(weights.astype(np.float32))
    parts = pages.withColumn("_p", F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))).drop(url)

    def prepare():
        w = sent.value

        def compute(values):
            block = [float(w[slots(v["host"], v["path"])].sum() + w[-1]) > 0 for v in values]
            return [[v["host"] for v in values], [v["path"] for v in values], ["block" if b else "allow" for b in block]]

        return compute

    judged = replace_column(parts, "_p", [T.StructField(n, T.StringType()) for n in ("host", "path", "verdict")], prepare)
    hosts = parts.select("_p.host").distinct()
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = (hosts.select("host", F.explode(above).alias("rule_host"))
               .join(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("says")), "rule_host")
               .groupBy(F.col("host").alias("_host")).agg(F.collect_list(F.struct("rule_host", "rule_path", "says")).alias("_rules")))
    best = F.array_max(F.transform(F.filter("_rules", lambda r: F.startswith(F.col("path"), r["rule_path"])), lambda r: F.struct(
        F.length(F.concat(r["rule_host"], r["rule_path"])).alias("n"), F.concat(r["rule_host"], r["rule_path"]).alias("rule"), r["says"].alias("says"))))
    return (judged.join(fitting, F.col("host") == F.col("_host"), "left").withColumn("_best", best)
            .withColumn("rule", F.col("_best.rule")).withColumn("verdict", F.coalesce("_best.says", "verdict"))
            .drop("_host", "_rules", "_best"))
