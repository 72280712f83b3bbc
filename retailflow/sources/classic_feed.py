"""Landing of the classic sales CSV feed into the raw table.

The feed has ten positional text fields. Loading trims spaces, turns the missing-value
tokens into NULL and rejects rows without an order id or with a field longer than the
raw table allows. Rejected rows never stop a load; they are kept with their reason.
Both the landed-line table and CSV files on disk are accepted; they go through the
same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_field
from .lines import number_lines

# The ten classic CSV fields in file order, with the raw table's length limit of each.
RAW_FIELDS = [
    ("order_id", 20),
    ("order_date", 20),
    ("customer_id", 20),
    ("customer_name", 100),
    ("product", 200),
    ("category", 100),
    ("region", 50),
    ("sales", 20),
    ("quantity", 10),
    ("profit", 20),
]
FIELD_NAMES = [name for name, _ in RAW_FIELDS]
LINEAGE = ["_load_timestamp", "_file_name", "_row_number"]
RAW_COLUMNS = FIELD_NAMES + LINEAGE

# Fields bind by position: a short line is filled up with NULLs, and what follows the tenth field is ignored.
CSV_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in FIELD_NAMES])
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def reject_reason(limits: list[tuple[str, int]] = RAW_FIELDS) -> F.Column:
    """The first rule a cleaned raw row breaks, or NULL when it is accepted."""
    rules = [(F.col("order_id").isNull(), "order_id is NULL")]
    rules += [(F.length(F.col(n)) > lim, f"{n} longer than {lim} characters") for n, lim in limits]
    expr = None
    for cond, reason in reversed(rules):
        expr = F.when(cond, F.lit(reason)) if expr is None else F.when(cond, F.lit(reason)).otherwise(expr)
    return expr


def tag_landed_lines(lines: DataFrame, limits: list[tuple[str, int]] = RAW_FIELDS) -> DataFrame:
    """Clean landed lines (ten fields, ``source_file``, ``line_number``, ``loaded_at``) and tag rejects.

    Output: the raw columns plus ``_reject_reason`` (NULL on accepted rows) and ``_line_number``.
    """
    cleaned = lines.select(
        *[clean_field(n).alias(n) for n in FIELD_NAMES],
        F.col("loaded_at").cast("timestamp_ntz").alias("_load_timestamp"),
        F.col("source_file").alias("_file_name"),
        (F.col("line_number") - 1).cast("bigint").alias("_row_number"),
        F.col("line_number").cast("bigint").alias("_line_number"),
    )
    return cleaned.withColumn("_reject_reason", reject_reason(limits))


def accepted(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("_reject_reason").isNull()).select(*RAW_COLUMNS)


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("_reject_reason").isNotNull()).select(*RAW_COLUMNS, "_reject_reason")


def load_raw(lines: DataFrame, limits: list[tuple[str, int]] = RAW_FIELDS) -> DataFrame:
    """Accepted raw rows of the landed lines; repeated rows stay."""
    return accepted(tag_landed_lines(lines, limits))


def csv_lines(scan: DataFrame) -> DataFrame:
    """The fields of a CSV scan beside each line's file, the file's load time and the split that holds the line."""
    return scan.select(
        *FIELD_NAMES,
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def number_csv_lines(lines: DataFrame) -> DataFrame:
    """Replace the split of each of the ``csv_lines`` by ``line_number``, its line in the file; the header is line 1."""
    return number_lines(lines).select(*FIELD_NAMES, "source_file", "loaded_at", (F.col("_line") + 2).alias("line_number"))
