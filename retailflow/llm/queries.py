"""Reports over the ``documents`` table, one for each text operator, as functions of (spark, data_dir).

Each applies its operator to every document and whole text with the settings used in production, and
returns ids, counts and digests instead of texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .bpe_codec import encode_documents
from .decontamination import find_benchmark_passages
from .fill_in_middle import move_middles, restored
from .language_id import identify_languages, train_prototypes
from .lm_scoring import good_documents, score_documents, train_models
from .near_duplicates import near_duplicate_groups
from .quality_rules import judge_documents
from .secret_scan import scan_secrets
from .substring_dedup import remove_repeated_passages
from .token_counts import add_token_counts

TOKEN_LIMIT = 512


def tokenizer_path(file: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document, and the rules it breaks."""
    judged = judge_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken"]
    return judged.select("doc_id", *(F.col("quality").getField(c).alias(c) for c in counts))


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = add_token_counts(documents, tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def contaminated() -> Column:
    """At least a twentieth of the words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in each document, and whether it counts as contaminated."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(documents, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that earlier documents already have, and a digest of what is left."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def token_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, tokenizer_path("word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of known formats by kind, and all spans found, random-looking strings included."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return scanned.select("doc_id", counted("assign"), counted("access"), counted("hex"),
                          F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document by four-word shingles at a similarity of 0.8, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by their ids, that language prototypes are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document; two thirds of the labelled documents are learned from."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    prototypes = train_prototypes(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), prototypes)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def likeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document is like those labelled as good, by cross-entropy difference."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    models = train_models(documents, good_documents(documents, read_table(spark, data_dir, "labels")))
    return score_documents(documents, models).select("doc_id", "n_words", "target_loss", "background_loss", "score")


def fill_in_middle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut, with digests of the text to learn from and of the text restored from it."""
    moved = move_middles(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return moved.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
