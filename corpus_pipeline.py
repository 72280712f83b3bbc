"""Preparing a document table for language-model training, in five stages.

Each stage takes (spark, documents, data_dir) and works on all that the stage before it kept. All but
the last return the columns of ``documents``; the last one adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailflow.llm.bpe_codec import encode_documents
from retailflow.llm.decontamination import find_benchmark_passages
from retailflow.llm.frames import packed
from retailflow.llm.near_duplicates import drop_near_duplicates
from retailflow.llm.quality_rules import good_documents
from retailflow.llm.queries import contaminated, tokenizer_path
from retailflow.llm.secret_scan import redact_secrets
from retailflow.sources.storage import materialize
from retailflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, by five-word shingles at a similarity of 0.8."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    found = find_benchmark_passages(packed(docs, text="text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(~contaminated()).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask, and bring the count of characters up to date."""
    masked = redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def add_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and the text that they decode to."""
    return encode_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_passages", drop_contaminated),
    ("secrets", mask_secrets),
    ("token_ids", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written to shared storage and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
