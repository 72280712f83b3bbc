"""Token counts of whole texts under a byte-level BPE vocabulary, without producing the tokens.

The distinct pieces of a batch are merged together (``bpe_merge``) and only the number of symbols
left of each is kept; a text's count is the sum over its pieces.

Defined results: a null or empty text has no tokens and no bytes; repeated rows are counted alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe_merge import MergeTable
from .frames import packed, row_schema, unpacked
from .pretokens import numbered_pieces, text_slices

# The split pattern of byte-level vocabularies: contractions, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def count_tokens(texts: list[str], table: MergeTable) -> np.ndarray:
    """Tokens of each text; a special token's string in a text counts as one."""
    pieces, rows = numbered_pieces(texts, PIECES, table.special)
    _, bounds = table.merge([p.encode("utf-8") for p in pieces])
    # Special tokens have negative numbers, which index the ones at the end.
    lengths = np.r_[np.diff(bounds), np.ones(table.size, np.int64)]
    return np.array([lengths[row].sum() for row in rows], np.int64)


def add_token_counts(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """The documents with ``n_bytes`` and ``n_tokens`` (both ``bigint``) of the text column.

    ``tokenizer`` is the path of the vocabulary file, read once by the program that builds the query.
    Columns of these two names are replaced.
    """
    table = MergeTable.load(tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            counts = [count_tokens(texts, table) for texts in text_slices(column)]
            tokens = np.concatenate(counts) if counts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n_bytes"), pa.array(tokens)],
                                             ["row", "n_bytes", "n_tokens"])

    work = packed(documents, text=text)
    work = work.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    schema = row_schema(work, "n_bytes bigint, n_tokens bigint")
    return unpacked(work.mapInArrow(counted, schema), "n_bytes", "n_tokens")
