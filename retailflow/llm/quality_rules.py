"""Quality rules for documents: a threshold table compiled into one projection.

``measure`` counts words, characters, symbols, lines, stop words and repeats of each text, and
``judge`` turns a table of rules (a ratio of two counts and the range it must lie in) into one
column naming the rules a text breaks. Both are plain column expressions, so a whole corpus is
judged in the scan that reads it, without a shuffle.

Defined results: a null or blank text has no words, so it breaks the minimum length and is
rejected; a ratio whose denominator is zero breaks no rule; repeated rows are judged alike.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import packed, unpacked

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "with", "for", "was", "by", "be", "this", "on", "a",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "des", "ein", "im", "dem",
    "de", "la", "le", "les", "et", "des", "que", "en", "un", "une", "du", "est", "pour", "dans",
    "el", "los", "las", "y", "se", "del", "con", "por", "para", "al", "su", "es",
]


class Rule(NamedTuple):
    """A text passes when ``low <= part / whole <= high``; a missing bound is open."""

    name: str
    part: str
    whole: str
    low: float | None
    high: float | None


RULES = [
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols_per_word", "n_symbols", "n_words", None, 0.25),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.03, None),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", None, 0.5),
    Rule("bullet_line_share", "n_bullet_lines", "n_lines", None, 0.9),
    Rule("cut_line_share", "n_cut_lines", "n_lines", None, 0.5),
]


def _joined(runs: Column, length: int) -> Column:
    """Hash of each run together with the run that starts ``length`` words later."""
    return F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + length)))


def _repeated_words(ordered: Column) -> Column:
    """Words inside windows that occur twice or more, from the windows' hashes and places in hash order.

    Equal hashes are neighbours; the start words left are walked once, in text order, and each adds
    the words that the windows before it didn't cover.
    """
    size = F.lit(REPEAT_WINDOW)
    beside = F.transform(ordered, lambda w, j: F.when(
        (w["h"] == F.get(ordered, j - 1)["h"]) | (w["h"] == F.get(ordered, j + 1)["h"]), w["i"]))
    starts = F.array_sort(F.array_compact(beside))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    return F.aggregate(starts, start, lambda a, i: F.struct(
        (a["covered"] + F.least(size, i + size - a["end"])).alias("covered"), (i + size).alias("end")))["covered"]


def measure(texts: DataFrame) -> DataFrame:
    """Add the counts that rules refer to, from the column ``text``; every count is a ``bigint``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.col("words")
    texts = texts.withColumns({
        "words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)),
    })
    # The hash of each word's run of 2, 4 and then 8 words comes from two hashes of the length before.
    texts = texts.withColumn("runs_2", _joined(words, 1))
    texts = texts.withColumn("runs_4", _joined(F.col("runs_2"), 2))
    texts = texts.withColumn("runs_8", _joined(F.col("runs_4"), 4))
    texts = texts.withColumn("windows", F.slice("runs_8", 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))))
    # A column of its own: inside a lambda function, an expression is worked out for every element.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    texts = texts.withColumn("ordered", F.when(repeats, F.array_sort(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    lines = F.col("lines")
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.coalesce(_repeated_words(F.col("ordered")), F.lit(0)),
        "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS + [w.capitalize() for w in STOP_WORDS]))),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]\s"))),
        "n_cut_lines": F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))),
    }
    kept = [c for c in texts.columns if c not in ("words", "lines", "runs_2", "runs_4", "runs_8", "windows", "ordered") and c not in counts]
    return texts.select(*kept, *(c.cast("bigint").alias(name) for name, c in counts.items()))


def broken_rules(rules: list[Rule] = RULES) -> Column:
    """Names of the rules that the counted text breaks, in the table's order."""
    def broken(rule: Rule) -> Column:
        ratio = F.col(rule.part) / F.when(F.col(rule.whole) != 0, F.col(rule.whole))
        outside = F.lit(False)
        if rule.low is not None:
            outside |= ratio < rule.low
        if rule.high is not None:
            outside |= ratio > rule.high
        return F.when(outside, F.lit(rule.name))

    return F.array_compact(F.array(*(broken(rule) for rule in rules)))


def judge_documents(documents: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The documents with one more column ``quality``: the counts, ``base_failed``, ``broken`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated eight-word windows.
    ``kept``: neither that nor any rule of the table. A column named ``quality`` is replaced.

    To filter on it, use ``good_documents`` or write the result first. Spark moves a filter below the
    counts and repeats their expressions there, which takes very long.
    """
    work = measure(packed(documents, text=text))
    counts = [c for c in work.columns if c not in ("row", "text")]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    work = work.withColumns({"base_failed": base_failed, "broken": broken_rules(rules)})
    kept = ~F.col("base_failed") & (F.size("broken") == 0)
    return unpacked(work.select("row", F.struct(*counts, "base_failed", "broken", kept.alias("kept")).alias("quality")), "quality")


def good_documents(documents: DataFrame, text: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """The documents that ``judge_documents`` keeps, with their own columns only.

    Each one comes out of a list of one row or none: unlike a filter, that stays above the counts, so
    nothing is worked out twice or written in between.
    """
    judged = judge_documents(packed(documents, text=text), rules=rules)
    return judged.select(F.explode(F.when(F.col("quality.kept"), F.array("row"))).alias("row")).select("row.*")
