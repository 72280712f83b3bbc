"""Conversations from messages that quote each other: quotation linking.

A line's quote level is the number of ``>`` before it. Quoted lines are normalised and hashed, and each
is joined to the latest earlier message of its conversation that wrote the line itself. The message that
most of the outermost quoted lines come from is the one replied to; deeper levels decide only where the
outermost ones lead nowhere. What remains is each message's own text, placed after the one it answers.

Everything is DataFrame functions. Lines meet through one ordered pass over each distinct line, never
as pairs, so a line that many messages share costs no more than other lines.

Defined results: a null text is an empty message; a message that quotes nothing known starts a thread;
repeated rows stay and get the same links; a line without letters or digits links nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .frames import named

QUOTE_MARKS = r"^[\x20\t]*(>[\x20\t]*)+"


def normalised(line: Column) -> Column:
    """Letters and digits in lower case, everything else as single blanks."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def _lines(messages: DataFrame) -> DataFrame:
    """Each line with its quote level and the hash of its normalised words."""
    line = F.col("line")
    marks = F.regexp_extract(line, QUOTE_MARKS, 0)
    lines = messages.select("conversation", "position", F.explode(F.split("text", "\n")).alias("line"))
    lines = lines.select("conversation", "position", F.regexp_count(marks, F.lit(">")).alias("level"),
                         normalised(F.regexp_replace(line, QUOTE_MARKS, "")).alias("words"))
    return lines.where("words <> ''").select("conversation", "position", "level", F.xxhash64("words").alias("passage")).distinct()


def _replied_to(lines: DataFrame) -> DataFrame:
    """For each message that quotes an earlier one: ``reply_to``, that message's position."""
    earlier = Window.partitionBy("conversation", "passage").orderBy("position").rangeBetween(Window.unboundedPreceding, -1)
    source = F.max(F.when(F.col("level") == 0, F.col("position"))).over(earlier)
    found = lines.withColumn("source", source).where("level > 0 AND source IS NOT NULL")
    votes = found.groupBy("conversation", "position", "level", "source").agg(F.count("*").alias("lines"))
    best = F.max_by("source", F.struct(-F.col("level"), F.col("lines"), F.col("source")))
    return votes.groupBy("conversation", "position").agg(best.alias("reply_to"))


def _threads(replies: DataFrame) -> DataFrame:
    """The first message of each reply's thread and the number of replies on the way, by doubling the steps."""
    steps = materialize(replies.select("conversation", "position", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")))
    while True:
        further = steps.select("conversation", F.col("position").alias("thread"), F.col("thread").alias("beyond"), F.col("depth").alias("more"))
        joined = steps.join(further, ["conversation", "thread"], "left")
        steps = materialize(joined.select("conversation", "position", F.coalesce("beyond", "thread").alias("thread"),
                                          (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                                          F.col("beyond").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def link_quotations(messages: DataFrame, conversation: str = "conv_id", position: str = "turn",
                    speaker: str = "role", text: str = "text") -> DataFrame:
    """Messages without their quotations, with the message each replies to.

    Returns ``conversation``, ``thread`` (position of the thread's first message), ``depth`` (replies up to
    there), ``position``, ``reply_to``, ``speaker`` and ``text``. Ordered by the first four columns but
    ``depth``, every message comes after the one it answers. ``position`` is a whole number that grows in time.
    """
    own = messages.select(named(conversation).alias("conversation"), named(position).cast("bigint").alias("position"),
                          named(speaker).alias("speaker"), F.coalesce(named(text), F.lit("")).alias("text"))
    replies = materialize(_replied_to(_lines(own)))
    links = replies.join(_threads(replies), ["conversation", "position"])
    unquoted = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line.rlike(QUOTE_MARKS)), "\n")
    joined = own.join(links, ["conversation", "position"], "left")
    return joined.select("conversation", F.coalesce("thread", "position").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
                         "position", "reply_to", "speaker", F.trim(unquoted).alias("text"))
