import math
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, assert_same_rows
from weft.functions.text import WORD_DELIMITERS
from weft.operators.sketches import distinct_estimate, heavy_hitters
from weft.operators.words import (clean_stop_words, count_statistics, drop_stop_words, punct_pieces,
                                  tokenize, top_words, word_count)
from weft.plans import titles

LINES = ["The_River_(film)", "River-Delta,_now", "delta river", "O'Neil's_2010_Film", ""]
# Stop list with the odd entries a real list carries: padding, capitals, repeats, a blank line.
STOP = ["the", " The ", "now", "now", "", "a"]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_no bigint, text string")


@pytest.fixture()
def stop(spark):
    return spark.createDataFrame([(w,) for w in STOP], "word string")


def counts_of(lines, stop):
    return word_count(drop_stop_words(tokenize(lines, keep=()).select("word"), stop))


def test_word_counts(lines, stop):
    assert_same_rows(counts_of(lines, stop),
                     [("river", 3), ("delta", 2), ("film", 2), ("2010", 1), ("o'neil's", 1)])


def test_top_words_tie_order(lines, stop):
    counts = counts_of(lines, stop)
    assert [r.word for r in top_words(counts, 2, "desc").orderBy("rank").collect()] == ["river", "film"]
    assert [r.word for r in top_words(counts, 2, "asc").orderBy("rank").collect()] == ["river", "delta"]
    assert top_words(counts, 10, "desc").count() == 5


def test_punctuation_split_keeps_spaces(lines, stop):
    counts = word_count(drop_stop_words(punct_pieces(lines), stop))
    assert_same_rows(counts, [("river", 2), ("film", 2), ("delta", 1), ("delta river", 1),
                              ("o'neil's", 1), ("2010", 1)])


def test_stop_list_cleaning(stop):
    assert sorted(r.word for r in clean_stop_words(stop).collect()) == ["a", "now", "the"]


def test_tokens_unicode_and_control_characters(spark):
    texts = ["ΟΔΟΣ_İzmir", "\x07bell\x01_tab\tsep", "ΑΣ.Β", "a\r\nb"]
    df = spark.createDataFrame(list(enumerate(texts)), "line_no bigint, text string")
    got = {(r.line_no, r.position): r.word for r in tokenize(df).collect()}
    assert got[(0, 0)] == "οδος" and got[(0, 1)] == "i̇zmir"
    assert got[(1, 0)] == "bell" and got[(1, 1)] == "tab" and got[(1, 2)] == "sep"
    assert got[(2, 0)] == "ασ" and got[(2, 1)] == "β"
    assert got[(3, 0)] == "a" and got[(3, 1)] == "b"


def test_tokens_contain_no_delimiters(spark, sf001):
    tokens = titles.title_tokens(spark, sf001)
    pattern = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WORD_DELIMITERS) + "]"
    assert tokens.where(F.col("word").rlike(pattern) | (F.col("word") == "")).count() == 0


@pytest.mark.parametrize("center, var", [("exact", 0), ("floored", 1)])
def test_statistics_centres(spark, center, var):
    df = spark.createDataFrame([(x,) for x in [1, 1, 1, 1, 1, 1, 2, 2, 3, 3]], "count bigint")
    got = {r.statistic: r.value for r in count_statistics(df, "count", center).collect()}
    assert got == {"Mean": 1, "Sum": 16, "Min": 1, "Max": 3, "Var": var}


def test_statistics_known_answer(spark):
    counts = [1020, 1684, 893, 936, 1948, 1077, 771, 1065, 940, 800]
    df = spark.createDataFrame([(x,) for x in counts], "count bigint")
    got = {r.statistic: r.value for r in count_statistics(df).collect()}
    assert got == {"Mean": 1113, "Sum": 11134, "Min": 771, "Max": 1948, "Var": 136010}


def test_statistics_empty_input(spark):
    df = spark.createDataFrame([], "count bigint")
    assert {r.value for r in count_statistics(df).collect()} == {None}


SQL_PLANS = ["title_tokens", "stop_word_list", "title_word_counts", "title_word_counts_punct_split",
             "top_title_words", "top_title_words_ascending_ties", "top_title_words_punct_split",
             "top_title_statistics", "top_title_statistics_floored", "top_title_statistics_punct_split",
             "title_search_index", "title_word_pairs"]


@pytest.mark.parametrize("name", SQL_PLANS)
def test_plans_match_sql(spark, sf001, duck001, name):
    assert_matches_sql(getattr(titles, name)(spark, sf001), duck001, getattr(titles, name.upper() + "_SQL"))


def test_word_counts_ignore_ascii_case(spark, sf001, tmp_out):
    base = titles.title_word_counts(spark, sf001)
    upper_lines = spark.read.parquet(f"{sf001}/titles.parquet").select(
        "line_no", F.translate("text", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("text"))
    stop = spark.read.parquet(f"{sf001}/stop_words.parquet")
    assert_same_rows(counts_of(upper_lines, stop), base.collect())


def test_approximate_vocabulary_within_tolerance(spark, sf001):
    exact = titles.title_word_counts_punct_split(spark, sf001).count()
    words = titles.kept_pieces(spark, sf001)
    estimate = distinct_estimate(words, "word").first()[0]
    assert abs(estimate - exact) <= 0.05 * exact
    assert titles.title_vocabulary_size_approx(spark, sf001).first()[0] > 0


def test_heavy_hitters_guarantees(spark, sf001):
    words = titles.kept_words(spark, sf001)
    n = words.count()
    exact = {r.word: r["count"] for r in word_count(words).collect()}
    got = {r.word: r.est_count for r in heavy_hitters(words, 0.001, 0.0005).collect()}
    for word, c in exact.items():
        if c >= 0.001 * n:
            assert word in got
        if c < 0.0005 * n:
            assert word not in got
    for word, est in got.items():
        assert abs(est - exact[word]) <= 0.0005 * n


def test_heavy_hitters_on_skewed_tokens(spark):
    # One word holds a third of the rows; the rest is a long tail of distinct words.
    rows = [("hot",)] * 3000 + [(f"w{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "word string").repartition(8)
    got = {r.word: r.est_count for r in heavy_hitters(df, 0.001, 0.0005).collect()}
    assert set(got) == {"hot"} and abs(got["hot"] - 3000) <= 0.0005 * 9000


def test_index_of_titles_without_words(spark, tmp_out):
    spark.createDataFrame([(0, ""), (1, None), (2, "the")], "line_no bigint, text string").write.parquet(f"{tmp_out}/titles.parquet")
    spark.createDataFrame([("the",), (None,)], "word string").write.parquet(f"{tmp_out}/stop_words.parquet")
    assert titles.title_search_index(spark, tmp_out).isEmpty()


def test_index_and_pairs_by_hand(spark, tmp_out):
    # Made-up titles: a carriage return stays in its line, empty and repeated lines count.
    texts = ["Red fox\rred", "", "fox the owl", "fox the owl", "fox"]
    spark.createDataFrame(list(enumerate(texts)), "line_no bigint, text string").write.parquet(f"{tmp_out}/titles.parquet")
    spark.createDataFrame([("The ",), ("",)], "word string").write.parquet(f"{tmp_out}/stop_words.parquet")
    fox, red, owl = (math.log(5 / n) for n in (4, 1, 2))
    assert_same_rows(titles.title_search_index(spark, tmp_out), [
        ("red", 0, 2, 2 * red), ("fox", 0, 1, fox), ("fox", 2, 1, fox), ("owl", 2, 1, owl),
        ("fox", 3, 1, fox), ("owl", 3, 1, owl), ("fox", 4, 1, fox)])
    assert_same_rows(titles.title_word_pairs(spark, tmp_out), [("fox", "owl", 2, 2 * 5 / (4 * 2))])
