"""Phrases of any length that recur in several lines."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.operators.words import clean_stop_words
from weft.session import materialize

# A unit is a word with the stop words before it, so that a phrase begins and ends with a word.
LAST_WORD = "substring_index({}, ' ', -1)"
# Phrases of fewer units are extended on the cluster: most recur by chance and end there.
GROWN_FROM = 4


def word_units(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``line, lines, units``: the different lines of ``tokens(line_no, position, word)`` with two words or more.

    Stop words before the first and after the last word are left out. ``line`` is the smallest
    number and ``lines`` the count of the lines that are equal then.
    """
    stops = clean_stop_words(stop_words).withColumn("stop", F.lit(True))
    marked = tokens.join(stops, "word", "left").select("line_no", "position", F.concat("word", F.when(F.col("stop"), " ").otherwise("\n")).alias("part"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "part"))), lambda t: t["part"]), "")
    units = marked.groupBy("line_no").agg(F.split(text, "\n").alias("units"))
    # What follows the last word has no word of its own.
    ended = units.select("line_no", F.expr("slice(units, 1, size(units) - 1)").alias("units")).where(F.size("units") > 1)
    headed = ended.withColumn("units", F.expr(f"concat(array({LAST_WORD.format('units[0]')}), slice(units, 2, size(units)))"))
    folded = headed.groupBy(F.array_join("units", "\n").alias("text")).agg(F.min("line_no").alias("line"), F.count("*").alias("lines"))
    return folded.select("line", "lines", F.split("text", "\n").alias("units"))


def _run(length: int) -> str:
    """The ``length`` units from place ``at`` on, a line each. The first one stands without its stop words."""
    return f"concat_ws('\n', {LAST_WORD.format('units[at]')}, slice(units, at + 2, {length - 1}))"


def _start(length: int) -> Column:
    """All but the last unit of a ``phrase`` of ``length`` units."""
    return F.substring_index("phrase", "\n", length - 1)


def _end() -> Column:
    """All but the first unit of a ``phrase``, without the stop words at its beginning."""
    return F.regexp_replace("phrase", r"^[^\n]*+\n(?:[^\n ]*+ )*+", "")


def _common_runs(lines: DataFrame, length: int, min_lines: int) -> DataFrame:
    """``phrase, lines``: every run of ``length`` units that at least ``min_lines`` lines hold.

    A line is stored once, so its repeats are dropped before anything is shuffled.
    """
    runs = F.array_distinct(F.expr(f"transform(sequence(0, size(units) - {length}), at -> {_run(length)})"))
    held = lines.where(F.size("units") >= length).select(F.explode(runs).alias("phrase"), "lines")
    return held.groupBy("phrase").agg(F.sum("lines").alias("lines")).where(F.col("lines") >= min_lines)


def _not_in_longer(phrases: DataFrame, longer: DataFrame, length: int) -> DataFrame:
    """``phrase, words, lines`` of the ``phrases`` that are in none of the ``longer`` ones, of ``length`` units, with equally many lines."""
    parts = longer.select(F.explode(F.array(_start(length), _end())).alias("phrase"), "lines")
    return _listed(phrases.join(parts, ["phrase", "lines"], "left_anti"))


def _listed(phrases: DataFrame) -> DataFrame:
    text = F.translate("phrase", "\n", " ")
    return phrases.select(text.alias("phrase"), F.size(F.split(text, " ")).alias("words"), "lines")


def _occurrences(lines: DataFrame, length: int, starts: DataFrame) -> DataFrame:
    """``phrase, line, lines, size, before, after``: every run of ``length`` units that begins with a phrase of ``starts``."""
    at = lines.where(F.size("units") >= length).select("*", F.explode(F.sequence(F.lit(0), F.size("units") - length)).alias("at"))
    runs = at.select(F.expr(_run(length)).alias("phrase"), "line", "lines", F.size("units").alias("size"),
                     F.expr(f"if(at > 0, concat({LAST_WORD.format('units[at - 1]')}, ' ', units[at]), null)").alias("before"),
                     F.expr(f"get(units, at + {length})").alias("after"))
    return runs.withColumn("start", _start(length)).join(starts.select(F.col("phrase").alias("start")), "start", "left_semi").drop("start")


def _summary(found: DataFrame, min_lines: int) -> DataFrame:
    """``phrase, lines, work, whole``: phrases of enough lines, and whether they do not always follow the same word.

    Where one word comes before every occurrence, it does so for all longer phrases with this beginning too,
    so none of them is whole.
    """
    by_line = found.groupBy("phrase", "line").agg(
        F.first("lines").alias("lines"), F.first("size").alias("size"), F.min("before").alias("low"), F.max("before").alias("high"),
        F.count_if(F.col("before").isNull()).alias("first"))
    whole = by_line.groupBy("phrase").agg(F.sum("lines").alias("lines"), F.sum("size").alias("work"), F.min("low").alias("low"),
                                          F.max("high").alias("high"), F.sum("first").alias("first"))
    return whole.where(F.col("lines") >= min_lines).select(
        "phrase", "lines", "work", ((F.col("first") > 0) | (F.col("low") != F.col("high"))).alias("whole"))


def _unextended(found: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, words, lines`` of the ``phrases`` that no further word on either side keeps in equally many lines."""
    sides = F.explode(F.array(
        F.struct(F.lit("before").alias("side"), F.col("before").alias("unit")),
        F.struct(F.lit("after").alias("side"), F.col("after").alias("unit"))))
    longer = (found.join(phrases.select("phrase"), "phrase").select("phrase", "line", "lines", sides.alias("next")).where("next.unit is not null").distinct()
              .groupBy("phrase", "next").agg(F.sum("lines").alias("kept")).groupBy("phrase").agg(F.max("kept").alias("kept")))
    return _listed(phrases.join(longer, "phrase", "left").where("kept is null or kept < lines"))


def grow_phrases(lines: list[int], units: list[list[str]], start: str, length: int, min_lines: int) -> Iterator[tuple[str, int, int]]:
    """Every whole phrase that begins with ``start``, a phrase of ``length`` units with a line each, as text, words and lines."""
    head, *rest = start.split("\n")
    found = [(i, at) for i, line in enumerate(units) for at in range(len(line) - length + 1)
             if line[at].rpartition(" ")[2] == head and line[at + 1:at + length] == rest]
    open_groups = [(found, length)]
    while open_groups:
        found, size = open_groups.pop()
        count = sum(lines[i] for i in {i for i, _ in found})
        if count < min_lines:
            continue
        after = defaultdict(list)
        for i, at in found:
            if at + size < len(units[i]):
                after[units[i][at + size]].append((i, at))
        open_groups += [(group, size + 1) for group in after.values()]
        kept = Counter()
        for unit, i in {(unit, i) for unit, group in after.items() for i, _ in group}:
            kept["after", unit] += lines[i]
        if count in kept.values():
            continue
        for before, i in {((units[i][at - 1].rpartition(" ")[2], units[i][at]), i) for i, at in found if at}:
            kept["before", before] += lines[i]
        if count not in kept.values():
            i, at = found[0]
            text = " ".join([head, *units[i][at + 1:at + size]])
            yield text, text.count(" ") + 1, count


def recurring_phrases(tokens: DataFrame, stop_words: DataFrame, min_lines: int = 3, task_units: int = 1_000_000) -> DataFrame:
    """``phrase, words, lines``: runs of tokens, from one word to another, that at least ``min_lines`` lines hold.

    A phrase that is part of a longer one with equally many lines is left out. Stop words count inside a phrase,
    not at its ends. Equal lines are folded first.

    Phrases of fewer than ``GROWN_FROM`` units are counted on the cluster. Few are left from there on. The lines of
    such a phrase are handed to one task, which grows it to any length, if they have ``task_units`` words or fewer.
    A more common phrase is extended by a word at a time on the cluster, which splits its lines into smaller groups,
    until each fits a task.
    """
    lines = materialize(word_units(tokens, stop_words))
    counted = [materialize(_common_runs(lines, length, min_lines)) for length in range(2, GROWN_FROM)]
    length, found = GROWN_FROM, _occurrences(lines, GROWN_FROM, counted[-1])
    phrases = materialize(_summary(found, min_lines))
    result = None
    for i, longer in enumerate([*counted[1:], phrases]):
        whole = _not_in_longer(counted[i], longer, i + 3)
        result = whole if result is None else result.union(whole)
    while True:
        small = phrases.where(F.col("whole") & (F.col("work") <= task_units)).select("phrase")
        # Stored, so that only as many lines are looked up as such phrases need.
        members = materialize(found.join(small, "phrase", "left_semi").select("phrase", "line").distinct())
        result = result.union(members.join(lines, "line").groupBy("phrase").applyInPandas(_grower(length, min_lines), "phrase string, words int, lines bigint"))
        common = materialize(phrases.where(F.col("whole") & (F.col("work") > task_units)))
        if common.isEmpty():
            return result
        result = result.union(_unextended(found, common))
        length += 1
        found = _occurrences(lines, length, common)
        phrases = materialize(_summary(found, min_lines))


def _grower(length: int, min_lines: int):
    def grow(group: pd.DataFrame) -> pd.DataFrame:
        units = [list(u) for u in group["units"]]
        rows = grow_phrases(group["lines"].tolist(), units, group["phrase"].iat[0], length, min_lines)
        return pd.DataFrame(rows, columns=["phrase", "words", "lines"])
    return grow
