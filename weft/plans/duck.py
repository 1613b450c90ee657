"""DuckDB SQL fragments shared by the SQL statements of the plans.

DuckDB lower-cases with simple case mappings, so the fragments first rewrite the two
characters whose full mapping differs: capital I with dot above becomes i plus U+0307, and
a capital sigma at the end of a word becomes a final small sigma.
"""

from __future__ import annotations

from weft.functions.text import EDGE_CONTROL, PUNCTUATION_DELIMITERS, WORD_DELIMITERS, char_class

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\x{27}.:\x{B7}\x{2018}\x{2019}\x{2024}\x{2027}"
_FINAL_SIGMA = f"([{_CASED}][{_IGNORABLE}]*)Σ([{_IGNORABLE}]*(?:[^{_CASED}{_IGNORABLE}]|$))"


def full_lower(expr: str) -> str:
    """SQL lower-casing ``expr`` by full Unicode rules."""
    sigma = f"regexp_replace({expr}, '{_FINAL_SIGMA}', '\\1ς\\2', 'g')"
    return f"lower(replace({sigma}, 'İ', 'i' || chr(775)))"


def strip_edges(expr: str) -> str:
    return f"regexp_replace({expr}, '{EDGE_CONTROL}', '', 'g')"


def word_tokens(expr: str, delimiters: str = WORD_DELIMITERS) -> str:
    """SQL list of the lower-cased, edge-stripped, non-empty pieces of ``expr``."""
    parts = f"regexp_split_to_array({full_lower(expr)}, '{char_class(delimiters)}')"
    return f"list_filter(list_transform({parts}, lambda p: {strip_edges('p')}), lambda p: p <> '')"


def punct_pieces(expr: str, delimiters: str = PUNCTUATION_DELIMITERS) -> str:
    """SQL list of the non-empty pieces of ``expr`` split at punctuation, each lower-cased."""
    parts = f"regexp_split_to_array({expr}, '{char_class(delimiters)}')"
    return f"list_transform(list_filter({parts}, lambda p: p <> ''), lambda p: {full_lower('p')})"


STOP_WORDS = (
    f"SELECT DISTINCT {full_lower(strip_edges('word'))} AS word FROM stop_words "
    f"WHERE {strip_edges('word')} <> ''")


def statistics(values: str, variance: str = "exact") -> str:
    """SQL of the five integer statistics over the column ``x`` of the query ``values``."""
    var = ("(n * q - s * s) // (n * n)" if variance == "exact"
           else "(q - 2 * (s // n) * s + n * (s // n) * (s // n)) // n")
    agg = (f"SELECT count(x)::HUGEINT AS n, sum(x)::HUGEINT AS s, sum(x::HUGEINT * x) AS q, "
           f"min(x) AS lo, max(x) AS hi FROM ({values})")
    rows = [("Mean", "CASE WHEN n > 0 THEN s // n END"), ("Sum", "s"), ("Min", "lo"),
            ("Max", "hi"), ("Var", f"CASE WHEN n > 0 THEN {var} END")]
    selects = [f"SELECT '{name}' AS statistic, CAST({expr} AS BIGINT) AS value FROM a"
               for name, expr in rows]
    return f"WITH a AS ({agg}) " + " UNION ALL ".join(selects)
