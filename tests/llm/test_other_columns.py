"""Columns that an operator does not use come back unchanged, also when it uses their names inside."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetflow.llm import chats, decontamination, mixing, secrets, toxicity, url_lists

NAMES = ["score", "total", "dense", "toxic", "entry", "hits", "n_words", "items", "item_id", "known", "tested", "place", "start",
         "end", "id", "of", "key", "copy", "copies", "size", "text_key", "extra", "share", "unit", "part", "target", "source_size",
         "address", "at", "rule", "since", "until", "covering", "lists", "blocked", "said", "check", "n_turns", "a", "b", "more"]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents that every stage keeps whole."""
    made = spark.range(1, 21).select(F.col("id").alias("doc_id"), F.concat(F.lit("plain words "), "id").alias("text"),
                                     F.lit("s").alias("source"))
    return made.withColumns({name: F.concat(F.lit(name), "doc_id") for name in NAMES})


@pytest.mark.parametrize("stage", ["toxicity", "decontamination", "secrets", "mixing"])
def test_stages_return_all_columns(spark, docs, stage):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, "another text")], "item_id long, text string")
    out = {"toxicity": lambda: toxicity.without_toxic(docs, labels),
           "decontamination": lambda: decontamination.without_benchmark_passages(docs, items),
           "secrets": lambda: secrets.redact_secrets(docs), "mixing": lambda: mixing.mix_sources(docs)}[stage]()
    assert out.columns == docs.columns
    assert sorted(out.collect()) == sorted(docs.collect())


def test_secrets_and_lists_add_their_own_columns(spark, docs):
    found = secrets.find_secrets(docs)
    assert found.columns == [*docs.columns, "secrets"] and sorted(found.drop("secrets").collect()) == sorted(docs.collect())
    entries = spark.createDataFrame([], "list string, rule string, action string, dated int")
    captures = docs.withColumns({"url": F.lit("http://a.org"), "fetched_at": F.lit(1)})
    listed = url_lists.listed_captures(captures, entries)
    other = [c for c in captures.columns if c not in ("lists", "blocked")]
    assert sorted(listed.select(other).collect()) == sorted(captures.select(other).collect())


def test_chats_ignore_other_columns(docs):
    turns = docs.withColumns({"conv_id": F.col("doc_id"), "turn": F.lit(0), "role": F.lit("user")})
    assert chats.render_conversations(turns).count() == 20
