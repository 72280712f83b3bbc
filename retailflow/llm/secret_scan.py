"""Secrets in texts: known formats, and strings that look random to two character models.

Three patterns find assigned values, access keys and long hexadecimal strings. Further candidates
are long runs of key characters; each is scored with two first-order character Markov models, one
trained on random strings (the secrets the patterns found) and one on ordinary identifiers (the
words of the same texts), and reported when the log-likelihood ratio favours the random model.
Everything is column expressions; only the trained table, one number per pair of characters,
passes through the driver.

Defined results: a null or empty text has no secrets; texts without any secret to train on give a
model of equal counts, which reports nothing; repeated rows are scanned alike.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .frames import packed, unpacked

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
# Whole runs only: a run that is too short would otherwise be tried again from each of its characters.
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
MIN_ASSIGNED, MIN_ACCESS = 8, 16

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
#: Different texts to train on at most, of those with known secrets and of those without.
TRAINING_TEXTS = 20_000
#: Mean log-likelihood ratio per pair of characters from which a candidate is reported.
MIN_RATIO = 0.5
#: Imagined pairs that follow the characters' overall frequencies.
LEANING = 5.0


def _spans(text: Column, pattern: str, kind: str, enough) -> Column:
    """Spans of the pattern's matches, left to right, that satisfy ``enough`` (a function of the match's index).

    The text between matches and the matches themselves alternate, so their lengths add up to positions.
    """
    between, found = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    walk = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(a: Column, piece: Column) -> Column:
        start = a["at"] + F.length(piece["between"])
        end = start + F.length(piece["found"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(a["spans"], span).alias("spans"))

    pieces = F.slice(F.arrays_zip(between.alias("between"), found.alias("found")), 1, F.size(found))
    spans = F.aggregate(pieces, walk, step)["spans"]
    chosen = F.filter(F.transform(spans, lambda s, i: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"),
        enough(s, i).alias("enough"))), lambda s: s["enough"])
    return F.when(text.rlike(pattern), chosen)


def _known_secrets(texts: DataFrame) -> DataFrame:
    """Add ``known``, the spans of the three patterns ordered by start and kind."""
    text = F.col("text")
    texts = texts.withColumn("values", F.transform(
        F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v)))
    found = [
        _spans(text, ASSIGN, "assign", lambda s, i: F.get("values", i) >= MIN_ASSIGNED),
        _spans(text, ACCESS, "access", lambda s, i: s["end"] - s["start"] >= MIN_ACCESS),
        _spans(text, HEX, "hex", lambda s, i: F.lit(True)),
    ]
    none = F.array().cast("array<struct<start:int,kind:int,end:int,enough:boolean>>")
    return texts.withColumn("known", F.array_sort(F.concat(*(F.coalesce(f, none) for f in found)))).drop("values")


def _training_texts(texts: DataFrame, most: int) -> DataFrame:
    """(``text``, ``copies``, ``known``) of up to ``most`` different texts with known secrets and as many without.

    All texts are searched first, so secrets are trained on however rare they are.
    """
    texts = texts.select("text", F.xxhash64("text").alias("key"))
    labelled = materialize(_known_secrets(texts).groupBy("key", (F.size("known") > 0).alias("secret")).agg(F.count("*").alias("copies")))
    with_secrets, without = (labelled.where(kind).orderBy("key").limit(most) for kind in ("secret", "NOT secret"))
    chosen = with_secrets.union(without).select("key", "copies")
    return _known_secrets(texts.join(chosen, "key").dropDuplicates(["key"]).select("text", "copies"))


def train_ratios(texts: DataFrame, most: int = TRAINING_TEXTS) -> list[float]:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary identifiers.

    ``texts`` has a column ``text``. Trains on up to ``most`` different texts with known secrets and as many
    without, those with the smallest hashes. Returns ``len(ALPHABET) ** 2`` numbers, row by row of the first character.
    """
    size = len(ALPHABET)
    text = F.col("text")
    sample = _training_texts(texts, most)
    secrets = F.transform("known", lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"]))
    secrets = F.transform(secrets, lambda s: F.regexp_extract(s, r"[A-Za-z0-9+/_-]+$", 0))
    words = F.filter(F.split(text, "[^A-Za-z0-9+/_-]+"), lambda w: F.length(w) >= 6)
    words = F.when(F.size("known") == 0, words)
    labelled = sample.select("copies", F.explode(F.array(
        F.struct(F.lit(1).alias("random"), secrets.alias("strings")),
        F.struct(F.lit(0).alias("random"), words.alias("strings")))).alias("of")).select("copies", "of.*")
    labelled = labelled.select("copies", "random", F.explode("strings").alias("string"))
    pairs = labelled.select("copies", "random", F.explode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length("string") - 1, F.lit(1))), lambda i: F.substring("string", i, 2))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["n"] for r in pairs.where(F.length("pair") == 2)
              .groupBy("random", "pair").agg(F.sum("copies").alias("n")).collect()}

    def log_probabilities(label: int) -> list[float]:
        # Rare pairs lean on how frequent their second character is, so characters that a kind never has count too.
        table = [[counts.get((label, a + b), 0) for b in ALPHABET] for a in ALPHABET]
        single = [sum(column) + 0.5 for column in zip(*table)]
        share = [n / sum(single) for n in single]
        return [math.log((n + LEANING * p) / (sum(row) + LEANING)) for row in table for n, p in zip(row, share)]

    if not any(label for label, _ in counts):
        return [0.0] * size ** 2
    return [a - b for a, b in zip(log_probabilities(1), log_probabilities(0))]


def _random_spans(texts: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``random``: candidates outside the known spans whose mean ratio is high enough."""
    text, size = F.col("text"), len(ALPHABET)
    table = F.from_json(F.lit(json.dumps([round(r, 4) for r in ratios])), "array<double>")
    texts = texts.withColumn("candidates", F.when(text.rlike(CANDIDATE), _spans(text, CANDIDATE, "random", lambda s, i: F.lit(True))))
    apart = F.filter("candidates", lambda c: ~F.exists("known", lambda k: (k["start"] < c["end"]) & (c["start"] < k["end"])))

    def ratio(span: Column) -> Column:
        place = lambda i: F.instr(F.lit(ALPHABET), F.substring(text, i, 1)) - 1
        total = F.aggregate(F.sequence(span["start"] + 1, span["end"] - 1), F.lit(0.0),
                            lambda a, i: a + F.get(table, place(i) * size + place(i + 1)))
        return total / (span["end"] - span["start"] - 1)

    return texts.withColumn("random", F.filter(apart, lambda c: ratio(c) >= MIN_RATIO)).drop("candidates")


def scan_secrets(documents: DataFrame, text: str = "text", ratios: list[float] | None = None) -> DataFrame:
    """The documents with one more column ``secrets``, an array of (start, end, kind) ordered by start and kind.

    Positions count code points and ``end`` is exclusive. ``ratios``: a table from ``train_ratios``;
    by default it is trained on these documents. A column named ``secrets`` is replaced.
    """
    work = packed(documents, text=text).withColumn("text", F.coalesce("text", F.lit("")))
    if ratios is None:
        ratios = train_ratios(work.select("text"))
    work = _random_spans(_known_secrets(work), ratios)
    everything = F.array_sort(F.concat("known", F.coalesce("random", F.array().cast(work.schema["known"].dataType))))
    names = F.array(*(F.lit(k) for k in KINDS))
    return unpacked(work.withColumn("secrets", F.transform(everything, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("kind")))), "secrets")


def redact_secrets(documents: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every secret of ``text`` replaced by ``mask``; overlapping spans become one mask."""
    columns = documents.columns
    found = packed(scan_secrets(documents, text), text=text, secrets="secrets")
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    whole = F.col("text")

    def step(a: Column, s: Column) -> Column:
        upto = F.concat(a["done"], F.substring(whole, a["at"] + 1, s["start"] - a["at"]), F.lit(mask))
        return F.struct(F.when(s["start"] >= a["at"], upto).otherwise(a["done"]).alias("done"),
                        F.greatest(a["at"], s["end"]).alias("at"))

    cleaned = F.aggregate("secrets", start, step, lambda a: F.concat(a["done"], F.substring(whole, a["at"] + 1, F.length(whole))))
    found = found.withColumn("text", F.when(F.size("secrets") > 0, cleaned).otherwise(whole))
    own = {c: F.col("text") if c == text else F.col("row").getField(c) for c in columns}
    return found.select(*(column.alias(c) for c, column in own.items()))
