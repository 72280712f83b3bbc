"""Encoding texts as token ids and decoding them again, for a lower-casing BPE vocabulary with word ends.

The corpus's most frequent words are compiled, with their ids, into an automaton (``word_lexicon``)
that Spark ships to every executor as a file; words that it doesn't hold are merged pair by pair.
Both ways give the same ids, so the lexicon's size only changes the speed.

Defined results: a null or empty text has no ids and decodes to an empty text; repeated rows are
encoded alike; a corpus without words gives an empty lexicon.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .bpe_merge import MergeTable
from .frames import named, packed, row_schema, unpacked
from .pretokens import numbered_pieces, text_slices
from .shipping import least_frequent_shipped, ship, shipped
from .word_lexicon import Lexicon, compile_lexicon

# The split pattern of the vocabulary; white space separates words and is dropped.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Words of the lexicon at most; longer ones than ``LONGEST_WORD`` characters are left to merging.
LEXICON_WORDS = 1 << 16
LONGEST_WORD = 64


def normalise(text: str) -> str:
    """Composed and lower-cased character by character (a sigma doesn't change at a word's end)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def frequent_words(documents: DataFrame, text: str = "text", most: int = LEXICON_WORDS) -> list[bytes]:
    """The corpus's most frequent words in UTF-8, at most ``most`` of them; words equally frequent are all in or all out."""
    words = documents.select(F.explode(F.split(F.lower(named(text)), r"[^\p{L}]+")).alias("word"))
    counted = materialize(words.where(F.length("word").between(1, LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")))
    frequent = counted.where(F.col("n") >= least_frequent_shipped(counted, "n", most))
    return [r["word"].encode("utf-8") for r in frequent.select("word").collect()]


def encode(texts: list[str], table: MergeTable, lexicon: Lexicon) -> list[np.ndarray]:
    """Token ids of each text."""
    pieces, rows = numbered_pieces(texts, PIECES, table.special, normalise)
    words = [p.encode("utf-8") for p in pieces]
    rank = lexicon.ranks_of(words)
    unseen = np.flatnonzero(rank < 0)
    merged, bounds = table.merge([words[i] for i in unseen])
    # One array holds the ids of the lexicon, of the merged words and, last and backwards, the special tokens.
    ids = np.concatenate([lexicon.ids, merged, np.arange(table.size)[::-1]])
    starts, lengths = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    starts[unseen], lengths[unseen] = len(lexicon.ids) + bounds[:-1], np.diff(bounds)
    seen = np.flatnonzero(rank >= 0)
    starts[seen], lengths[seen] = lexicon.bounds[rank[seen]], np.diff(lexicon.bounds)[rank[seen]]
    starts = np.r_[starts, len(ids) - table.size + np.arange(table.size)]
    lengths = np.r_[lengths, np.ones(table.size, np.int64)]
    encoded = []
    for row in rows:
        size = lengths[row]
        shift = starts[row] - (np.cumsum(size) - size)
        encoded.append(ids[np.repeat(shift, size) + np.arange(size.sum())])
    return encoded


def decode(ids: np.ndarray, table: MergeTable) -> str:
    """The tokens' own strings, joined by spaces, as the vocabulary defines no other decoding."""
    return " ".join(map(table.tokens.__getitem__, ids.tolist()))


def encode_documents(documents: DataFrame, tokenizer: str, text: str = "text",
                     words: list[bytes] | None = None) -> DataFrame:
    """The documents with ``n_tokens``, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded``.

    ``tokenizer`` is the path of the vocabulary file. ``words`` go into the lexicon; by default the
    most frequent ones of these documents. Columns of the three names are replaced.
    """
    spark = documents.sparkSession
    table = MergeTable.load(tokenizer)
    name = ship(spark, compile_lexicon(frequent_words(documents, text) if words is None else words, table))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text")):
                ids = encode(texts, table, Lexicon(shipped(name)))
                columns = [batch.column("row").slice(done, len(texts)), pa.array([len(i) for i in ids], pa.int64()),
                           pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                           pa.array([decode(i, table) for i in ids], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["row", "n_tokens", "ids", "decoded"])
                done += len(texts)

    work = packed(documents, text=text)
    schema = row_schema(work, "n_tokens bigint, ids binary, decoded string")
    return unpacked(work.mapInArrow(encoded, schema), "n_tokens", "ids", "decoded")
