"""Title jobs: tokens, word counts, top words and their statistics, sampling and sketches.

Tables: ``titles(line_no, text)`` and ``stop_words(word)``. The top-words chain runs as
separate jobs joined by ``key<TAB>count`` text files in a folder under the session's
shared checkpoint folder (or ``out_dir``): counts, then the top ten, then statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators.ordering import number_small
from weft.operators.phrases import recurring_phrases
from weft.operators.sampling import gather_lines, sample_indexes
from weft.operators.search import best_lines
from weft.operators.similarity import similar_sets
from weft.operators.sketches import distinct_estimate, heavy_hitters
from weft.operators.words import (clean_stop_words, count_statistics, drop_stop_words,
                                  punct_pieces, tokenize, top_words, word_count,
                                  word_pairs, word_weights)
from weft.plans import duck
from weft.session import scratch_path
from weft.sources.tables import read_table
from weft.sources.text import read_key_counts, read_lines, read_value_list, write_key_values


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "titles").select("line_no", "text")


def _stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words").select("word")


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}" if out_dir else scratch_path(spark, name)


def kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token rows (``word``) of all titles after stop-word removal."""
    tokens = tokenize(_titles(spark, data_dir), keep=()).select("word")
    return drop_stop_words(tokens, _stop_words(spark, data_dir))


def kept_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuation-split pieces (``word``) of all titles after stop-word removal."""
    return drop_stop_words(punct_pieces(_titles(spark, data_dir)), _stop_words(spark, data_dir))


def title_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_no, position, word``: every token of every title, stop words included."""
    return tokenize(_titles(spark, data_dir)).select(
        "line_no", F.col("position").cast("int").alias("position"), "word")


def stop_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word``: the distinct trimmed, lower-cased stop words."""
    return clean_stop_words(_stop_words(spark, data_dir))


def title_word_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``word, count`` of every non-stop word, written as ``word<TAB>count`` lines and read back."""
    path = _out(spark, out_dir, "title_word_counts")
    write_key_values(word_count(kept_words(spark, data_dir)), path, "word", "count")
    return read_key_counts(spark, path, "word", "count")


def title_word_counts_by_line_window(spark: SparkSession, data_dir: str, width: int = 10_000) -> DataFrame:
    """``window_start, word, count`` of every non-stop word within ranges of ``width`` line numbers."""
    tokens = drop_stop_words(tokenize(_titles(spark, data_dir), keep=("line_no",)), _stop_words(spark, data_dir))
    start = (F.col("line_no") - F.pmod("line_no", F.lit(width))).cast("bigint")
    return tokens.groupBy(start.alias("window_start"), "word").agg(F.count(F.lit(1)).alias("count"))


def title_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word_a, word_b, lines, lift``: non-stop words that at least two titles hold together."""
    lines = _titles(spark, data_dir)
    return word_pairs(drop_stop_words(tokenize(lines), _stop_words(spark, data_dir)), lines.count())


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_a, line_b, shared, similarity``: titles that share more than half of their words, without stop words."""
    return similar_sets(drop_stop_words(tokenize(_titles(spark, data_dir)), _stop_words(spark, data_dir)))


def title_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``phrase, words, lines``: phrases of any length that at least three titles hold, unless a longer one says as much."""
    # Dealt by number as whole texts, the words of a line are together already when they are gathered.
    lines = _titles(spark, data_dir).repartition("line_no")
    return recurring_phrases(tokenize(lines), _stop_words(spark, data_dir))


def title_search_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """``word, line_no, occurrences, weight``: which lines of a title file hold each non-stop word.

    Titles and stop words are written as text files and read back, the titles with line numbers.
    The index is written as a table sorted by word, so a search reads only the files of its words.
    """
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "title-search")
    _titles(spark, data_dir).orderBy("line_no").select("text").write.text(f"{base}/titles")
    _stop_words(spark, data_dir).write.text(f"{base}/stop_words")
    lines = read_lines(spark, f"{base}/titles", numbered=True, line_sep="\n")
    stop_words = read_value_list(spark, f"{base}/stop_words", line_sep="\n").withColumnRenamed("value", "word")
    # Counting the numbers within the query lets both uses of the lines share one pass that numbers them.
    total = lines.agg(F.count("line_no")).scalar()
    index = word_weights(drop_stop_words(tokenize(lines), stop_words), total)
    index.repartitionByRange("word", "line_no").sortWithinPartitions("word", "line_no").write.parquet(f"{base}/index")
    return spark.read.parquet(f"{base}/index")


def title_search_results(spark: SparkSession, data_dir: str, every: int = 1000) -> DataFrame:
    """``search_id, position, line_no, score``: the ten titles that best match each search.

    The searches are the texts of the titles whose number is a multiple of ``every``; all titles are searched.
    """
    lines = _titles(spark, data_dir)
    tokens = drop_stop_words(tokenize(lines), _stop_words(spark, data_dir))
    searches = tokens.where(F.col("line_no") % every == 0).select(F.col("line_no").alias("search_id"), "word")
    return best_lines(tokens, lines.count(), searches)


def title_word_counts_punct_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, count`` when only punctuation splits, so pieces keep their spaces and are not trimmed."""
    return word_count(kept_pieces(spark, data_dir))


def _top_chain(spark: SparkSession, counts: DataFrame, out_dir: str | None, name: str,
               k: int, ties: str) -> DataFrame:
    """Write the top ``k`` as ``word<TAB>count`` lines; return them read back and ranked."""
    path = _out(spark, out_dir, name)
    write_key_values(top_words(counts, k, ties), path, "word", "count")
    back = read_key_counts(spark, path, "word", "count")
    tie = F.col("word").desc() if ties == "desc" else F.col("word").asc()
    return number_small(back, [F.col("count").desc(), tie], "rank").select("rank", "word", "count")


def top_title_words(spark: SparkSession, data_dir: str, k: int = 10,
                    out_dir: str | None = None) -> DataFrame:
    """``rank, word, count``: the k most frequent non-stop words; a tie goes to the larger word."""
    return _top_chain(spark, word_count(kept_words(spark, data_dir)), out_dir, "top_title_words", k, "desc")


def top_title_words_ascending_ties(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``rank, word, count``: the k most frequent non-stop words; a tie goes to the smaller word."""
    return top_words(word_count(kept_words(spark, data_dir)), k, "asc")


def top_title_words_punct_split(spark: SparkSession, data_dir: str, k: int = 10,
                                out_dir: str | None = None) -> DataFrame:
    """``position, word, count``: the k most frequent punctuation-split pieces, listed by word."""
    path = _out(spark, out_dir, "top_title_words_punct_split")
    top = top_words(word_count(kept_pieces(spark, data_dir)), k, "asc")
    write_key_values(top, path, "word", "count")
    back = read_key_counts(spark, path, "word", "count")
    return number_small(back, [F.col("word").asc()]).select("position", "word", "count")


def _statistics_chain(spark: SparkSession, top: DataFrame, out_dir: str | None, name: str,
                      center: str) -> DataFrame:
    """Read the top counts back from their text lines, write the statistics as text lines."""
    base = _out(spark, out_dir, name)
    write_key_values(top, f"{base}/top", "word", "count")
    counts = read_key_counts(spark, f"{base}/top", "word", "count")
    write_key_values(count_statistics(counts, "count", center), f"{base}/statistics", "statistic", "value")
    stats = read_key_counts(spark, f"{base}/statistics", "statistic", "value")
    return stats.select("statistic", "value")


def top_title_statistics(spark: SparkSession, data_dir: str, k: int = 10,
                         out_dir: str | None = None) -> DataFrame:
    """``statistic, value``: Mean, Sum, Min, Max and floored population Var of the top k counts."""
    top = top_words(word_count(kept_words(spark, data_dir)), k, "desc")
    return _statistics_chain(spark, top, out_dir, "top_title_statistics", "exact")


def top_title_statistics_floored(spark: SparkSession, data_dir: str, k: int = 10,
                                 out_dir: str | None = None) -> DataFrame:
    """As ``top_title_statistics`` with the variance centred on the floored mean."""
    top = top_words(word_count(kept_words(spark, data_dir)), k, "desc")
    return _statistics_chain(spark, top, out_dir, "top_title_statistics_floored", "floored")


def top_title_statistics_punct_split(spark: SparkSession, data_dir: str, k: int = 10,
                                     out_dir: str | None = None) -> DataFrame:
    """Statistics of the k largest punctuation-split piece counts."""
    top = top_words(word_count(kept_pieces(spark, data_dir)), k, "asc")
    return _statistics_chain(spark, top, out_dir, "top_title_statistics_punct_split", "exact")


def title_vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """``distinct_words``: a HyperLogLog++ estimate (1% standard error) of the non-stop vocabulary."""
    return distinct_estimate(kept_words(spark, data_dir), "word")


def top_title_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, est_count``: words holding at least 0.1% of non-stop tokens, from mergeable summaries."""
    return heavy_hitters(kept_words(spark, data_dir), share=0.001, error=0.0005)


def title_sample_lines(spark: SparkSession, data_dir: str, seed: int = 1, n: int = 10000,
                       bound: int = 50000) -> DataFrame:
    """``draw, line_no, text``: the title at each seeded draw of a line position."""
    return gather_lines(_titles(spark, data_dir), sample_indexes(spark, seed, n, bound), bound)


def sampled_title_top_words(spark: SparkSession, data_dir: str, seed: int = 1, n: int = 10000,
                            bound: int = 50000, k: int = 20) -> DataFrame:
    """``rank, word, count``: the top k non-stop words of the sampled titles, ties by word ascending."""
    lines = title_sample_lines(spark, data_dir, seed, n, bound)
    words = drop_stop_words(tokenize(lines, keep=()).select("word"), _stop_words(spark, data_dir))
    return top_words(word_count(words), k, "asc")


# DuckDB statements over views ``titles`` and ``stop_words``.
_TOKENS = f"SELECT line_no, {duck.word_tokens('text')} AS w FROM titles"
_KEPT = (f"SELECT word FROM (SELECT unnest(w) AS word FROM ({_TOKENS})) "
         f"WHERE word NOT IN ({duck.STOP_WORDS})")
_COUNTS = f"SELECT word, count(*)::BIGINT AS count FROM ({_KEPT}) GROUP BY word"
_PIECES = (f"SELECT word FROM (SELECT unnest({duck.punct_pieces('text')}) AS word FROM titles) "
           f"WHERE word NOT IN ({duck.STOP_WORDS})")
_PIECE_COUNTS = f"SELECT word, count(*)::BIGINT AS count FROM ({_PIECES}) GROUP BY word"


def _top_sql(counts: str, k: int, tie: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY count DESC, word {tie}) AS INTEGER) AS rank, "
            f"word, count FROM ({counts}) ORDER BY count DESC, word {tie} LIMIT {k}")


TITLE_TOKENS_SQL = (f"SELECT line_no, CAST(unnest(range(len(w))) AS INTEGER) AS position, "
                    f"unnest(w) AS word FROM ({_TOKENS})")
STOP_WORD_LIST_SQL = duck.STOP_WORDS
TITLE_WORD_COUNTS_SQL = _COUNTS
TITLE_WORD_COUNTS_PUNCT_SPLIT_SQL = _PIECE_COUNTS
TOP_TITLE_WORDS_SQL = _top_sql(_COUNTS, 10, "DESC")
TOP_TITLE_WORDS_ASCENDING_TIES_SQL = _top_sql(_COUNTS, 10, "ASC")
TOP_TITLE_WORDS_PUNCT_SPLIT_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY word) AS INTEGER) AS position, word, count "
    f"FROM ({_top_sql(_PIECE_COUNTS, 10, 'ASC')})")
TOP_TITLE_STATISTICS_SQL = duck.statistics(
    f"SELECT count AS x FROM ({_top_sql(_COUNTS, 10, 'DESC')})", "exact")
TOP_TITLE_STATISTICS_FLOORED_SQL = duck.statistics(
    f"SELECT count AS x FROM ({_top_sql(_COUNTS, 10, 'DESC')})", "floored")
TOP_TITLE_STATISTICS_PUNCT_SPLIT_SQL = duck.statistics(
    f"SELECT count AS x FROM ({_top_sql(_PIECE_COUNTS, 10, 'ASC')})", "exact")
_HELD = (f"SELECT line_no, word, count(*) AS n FROM (SELECT line_no, unnest({duck.word_tokens('text')}) AS word FROM titles) "
         f"WHERE word NOT IN ({duck.STOP_WORDS}) GROUP BY line_no, word")
TITLE_SEARCH_INDEX_SQL = (
    f"WITH h AS ({_HELD}) SELECT word, line_no, n, n * ln((SELECT count(*) FROM titles) / count(*) OVER (PARTITION BY word)) "
    f"FROM h")
TITLE_WORD_PAIRS_SQL = (
    f"WITH h AS ({_HELD}), s AS (SELECT word, count(*) AS n FROM h GROUP BY word), "
    f"p AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS lines FROM h a JOIN h b ON a.line_no = b.line_no "
    f"AND a.word < b.word GROUP BY ALL HAVING count(*) > 1) SELECT word_a, word_b, lines, "
    f"lines * (SELECT count(*) FROM titles)::DOUBLE / (x.n * y.n) FROM p JOIN s x ON x.word = word_a JOIN s y ON y.word = word_b")
