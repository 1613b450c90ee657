import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows
from weft.operators import ngrams as ng
from weft.plans import ngrams
from weft.sources.delimited import read_unquoted, write_unquoted

ODD = [('"quoted', 1990, 3, 1), ("", 2000, 1, 1), ("trail  ", 2000, 2, 2), ("ATTRIBUTE", 1990, 1, 1),
       ("ATTRIBUTE", 1990, 1, 1), ("attribute", 1990, 5, 5), (None, 1991, 1, 1), ("x", None, 1, 1)]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame(ODD, ng.NGRAM_SCHEMA)


def test_tsv_round_trip_keeps_odd_words(spark, odd, tmp_out):
    complete = ng.complete_rows(odd)
    write_unquoted(complete, f"{tmp_out}/t", "\t")
    assert_same_rows(read_unquoted(spark, f"{tmp_out}/t", ng.NGRAM_SCHEMA, "\t"), complete.collect())


@pytest.mark.parametrize("bad", ["w\t1\t2", "w\t1\t2\t3\t4", "w\tx\t2\t3"])
def test_malformed_line_fails_read(spark, tmp_out, bad):
    spark.createDataFrame([("ok\t1\t2\t3",), (bad,)], "value string").write.text(f"{tmp_out}/bad")
    with pytest.raises(Exception, match="malformed line"):
        read_unquoted(spark, f"{tmp_out}/bad", ng.NGRAM_SCHEMA, "\t").select("word").collect()


def test_counts_on_odd_rows(odd):
    assert ng.count_matching(odd, "word", "ATTRIBUTE").first()[0] == 2
    assert ng.count_matching(odd, "word", "nothing").first()[0] == 0
    assert ng.row_count(odd).first()[0] == len(ODD)
    freq = {r.word: r["count"] for r in ng.group_frequency(odd).collect()}
    assert freq[None] == 1 and freq["ATTRIBUTE"] == 2 and sum(freq.values()) == len(ODD)


def test_self_join_size_equals_brute_force(odd):
    pairs = ng.distinct_rows(odd, ["word", "count1"])
    a, b = pairs.alias("a"), pairs.alias("b")
    brute = a.join(b, F.col("a.count1") == F.col("b.count1")).count()
    assert ng.self_join_size(pairs, "count1").first()[0] == brute


SQL_PLANS = [n[:-4].lower() for n in dir(ngrams) if n.endswith("_SQL") and not n.startswith("_")]


@pytest.mark.parametrize("name", SQL_PLANS)
def test_plans_match_sql(spark, sf001, duck001, name):
    assert_matches_sql(getattr(ngrams, name)(spark, sf001), duck001, getattr(ngrams, name.upper() + "_SQL"))


def test_load_writes_rows_aside(spark, sf001, tmp_out):
    loaded = ngrams.ngram_load(spark, sf001, rejects_dir=f"{tmp_out}/aside")
    aside = spark.read.parquet(f"{tmp_out}/aside")
    assert loaded.count() + aside.count() == ngrams.ngram_row_count(spark, sf001).first()[0]
    assert aside.dropna().count() == 0
