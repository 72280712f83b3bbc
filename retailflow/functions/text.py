"""Text expressions shared by the loaders and cleaners.

All helpers return Spark Column expressions, so they run inside whole-stage
code generation on the executors; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that the classic CSV loader reads as a missing value (compared exactly, case-sensitive).
CLASSIC_NULL_TOKENS = ["NULL", "null", "N/A", "NA", ""]

# Tokens that the medallion CSV loader leaves out of the payload object.
PAYLOAD_NULL_TOKENS = ["NULL", "null", ""]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing blanks (the space character only; tabs stay)."""
    return F.trim(col_of(c))


def null_if_token(c: Column | str, tokens: list[str] = CLASSIC_NULL_TOKENS) -> Column:
    """NULL when the value equals one of ``tokens`` exactly, else the value."""
    c = col_of(c)
    return F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)


def clean_field(c: Column | str, tokens: list[str] = CLASSIC_NULL_TOKENS) -> Column:
    """Trim spaces, then turn the missing-value tokens into NULL."""
    return null_if_token(trim_spaces(c), tokens)


# Text made only of letters and spaces (and no letter whose title case differs from its
# upper case), for which Spark's word-capitalising ``initcap`` gives the same result.
_LETTERS_AND_SPACES = r"^[\p{L} ]*$"
_TITLE_DIGRAPHS = "[\u01C4-\u01CC\u01F1-\u01F3]"


def title_case(c: Column | str) -> Column:
    """Upper-case every letter that follows a non-letter (or starts the text); lower-case the rest.

    ``o'dwyer-hahn`` becomes ``O'Dwyer-Hahn`` and ``3rd`` becomes ``3Rd``. Text of letters
    and spaces only takes the built-in ``initcap``; other text is split after every
    non-letter, so each piece starts with the letter to capitalise.
    """
    c = col_of(c)
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}])")
    general = F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )
    simple = c.rlike(_LETTERS_AND_SPACES) & ~c.rlike(_TITLE_DIGRAPHS)
    return F.when(simple, F.initcap(c)).otherwise(general)
