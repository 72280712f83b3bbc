"""Keeping a table's own columns apart from what an operator adds to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def named(column: str) -> Column:
    """The column of exactly this name, dots and back-ticks included."""
    return F.col("`" + column.replace("`", "``") + "`")


def packed(table: DataFrame, **columns: str) -> DataFrame:
    """The whole row as the struct ``row`` beside copies of the named columns.

    Steps between ``packed`` and ``unpacked`` can name their columns freely, whatever the table holds.
    """
    copies = [named(source).alias(name) for name, source in columns.items()]
    return table.select(F.struct(*(named(c).alias(c) for c in table.columns)).alias("row"), *copies)


def unpacked(work: DataFrame, *results: str) -> DataFrame:
    """The columns of ``row`` and then ``results``; a result replaces a column of its name."""
    own = [f for f in work.schema["row"].dataType.fieldNames() if f not in results]
    return work.select(*(F.col("row").getField(f).alias(f) for f in own), *results)


def row_schema(work: DataFrame, results: str) -> StructType:
    """The column ``row`` followed by the columns that ``results`` declares."""
    return StructType([work.schema["row"], *StructType.fromDDL(results).fields])
