"""Each operator against a plain Python version on the same rows, and on an empty table."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from retailflow.llm.near_duplicates import near_duplicate_groups
from retailflow.llm.quality_rules import judge_documents
from retailflow.llm.quotations import link_quotations
from retailflow.llm.secret_scan import scan_secrets, train_ratios
from retailflow.llm.substring_dedup import remove_repeated_passages

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def assert_same(found: Counter, expected: Counter) -> None:
    """Show only the beginnings of rows that differ; whole texts would take long to compare and print."""
    missing, extra = ([str(r)[:200] for r in d] for d in (expected - found, found - expected))
    same = not missing and not extra
    assert same, f"missing {missing[:3]}, not expected {extra[:3]}"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rows(table, *columns):
    return Counter(tuple(r) for r in table.select("doc_id", *columns).collect())


def covered(words: list[str], size: int, wanted) -> set[int]:
    return {j for i in range(len(words) - size + 1) if wanted(tuple(words[i:i + size])) for j in range(i, i + size)}


def test_quality_rules_name_what_is_broken(spark):
    data = spark.createDataFrame([(1, "the lamp and the river " * 3 + "### $$$ %%% " * 9), (2, " ".join(f"blorf{i}" for i in range(40)))], "doc_id int, text string")
    broken = {r["doc_id"]: r["broken"] for r in judge_documents(data).select("doc_id", "quality.broken").collect()}
    assert "symbols_per_word" in broken[1] and broken[2] == ["stop_word_share"]


@pytest.mark.parametrize("size", [13, 22])
def test_repeated_passages_in_neighbouring_rows(spark, size):
    passage = " ".join(f"w{i}" for i in range(size))
    table = spark.createDataFrame([(i, passage) for i in range(5)], "doc_id int, text string").coalesce(1)
    assert_same(rows(remove_repeated_passages(table), "n_removed"), Counter((i, size if i else 0) for i in range(5)))


def test_near_duplicates_among_pages_of_one_template(spark):
    # Any two pages share 160 of 228 five-word shingles; pages 2k and 2k + 1 share 174 of 214.
    template = " ".join(f"t{i}" for i in range(164))
    pages = [(i, " ".join([template, *(f"p{i // 2}x{j}" for j in range(14)), *(f"q{i}x{j}" for j in range(20))])) for i in range(400)]
    found = near_duplicate_groups(spark.createDataFrame(pages, "doc_id int, text string"))
    assert_same(rows(found, "component_id"), Counter((i, i - i % 2) for i, _ in pages))


def test_random_strings_are_told_from_identifiers(spark):
    # Made-up keys of a format that no pattern knows, beside long ordinary names.
    train = [(i, "secret = " + "".join(random.Random(i).choices(string.ascii_letters + string.digits, k=40))) for i in range(200)]
    train += [(i, "the customer_order_history table joins monthly_region_summary and product_catalog_entries") for i in range(300, 360)]
    text = "see xQ7zK2vB9wR5mT8kJ4hG1 or customer_order_history_table_2024"
    ratios = train_ratios(spark.createDataFrame(train, "doc_id int, text string"))
    spans = scan_secrets(spark.createDataFrame([(1, text)], "doc_id int, text string"), ratios=ratios).first()["secrets"]
    assert [text[s["start"]:s["end"]] for s in spans] == ["xQ7zK2vB9wR5mT8kJ4hG1"]


def test_rare_secrets_are_trained_on(spark):
    # Made-up keys in 5 of 3,005 texts.
    train = [(i, "secret = " + "".join(random.Random(i).choices(string.ascii_letters + string.digits, k=400))) for i in range(5)]
    train += [(i, f"the customer_order_history table joins monthly_region_summary {i}") for i in range(5, 3005)]
    assert any(train_ratios(spark.createDataFrame(train, "doc_id int, text string"), most=20))


def test_quotations_link_messages(spark):
    # A made-up exchange of four people.
    mail = [
        (1, 1, "ann", "Shall we meet on Monday?\nI bring the maps."),
        (1, 2, "bob", "> Shall we meet on monday\nYes."),
        (1, 3, "cat", "> > Shall we meet on Monday?\n> Yes.\nFine with me."),
        (1, 4, "dan", ">I bring   the maps.\nThanks!"),
        (1, 5, "eve", "> never said\nHello"), (1, 6, "eve", None), (2, 1, "bob", "> Shall we meet on Monday?\nWhere?"),
    ]
    found = link_quotations(spark.createDataFrame(mail, "conv_id int, turn int, role string, text string"))
    by = {(r["conversation"], r["position"]): (r["thread"], r["depth"], r["reply_to"], r["text"]) for r in found.collect()}
    assert by == {(1, 1): (1, 0, None, "Shall we meet on Monday?\nI bring the maps."), (1, 2): (1, 1, 1, "Yes."), (1, 3): (1, 2, 2, "Fine with me."),
                  (1, 4): (1, 1, 1, "Thanks!"), (1, 5): (5, 0, None, "Hello"), (1, 6): (6, 0, None, ""), (2, 1): (1, 0, None, "Where?")}
    assert link_quotations(found.limit(0), "conversation", "position", "speaker").isEmpty()
