"""Corpus operators on random small tables, against plain-Python versions of what they state."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetflow.llm import chats, mixing, nearest_vectors, secrets, url_lists


def test_lists_at_the_time_of_each_capture(spark):
    """Rules added, removed and added again, some on one date, for domains, their parents and paths."""
    drawn = random.Random(4)
    hosts = ["a.org", "x.a.org", "y.x.a.org", "b.org", "xa.org", "org"]
    paths = ["", "/", "/p", "/p/q", "/pq", "/p/q/r"]
    entries = [(drawn.choice("kl"), drawn.choice(hosts) + drawn.choice(["", "", "/p", "/p/q"]), drawn.choice(["add", "add", "remove", "note"]),
                drawn.randrange(12)) for _ in range(150)]
    captures = [(i, f"http://{drawn.choice(hosts)}{drawn.choice(paths)}", drawn.randrange(14)) for i in range(300)]

    def active(name: str, rule: str, at: int) -> bool:
        log = [(dated, action) for n, r, action, dated in entries if (n, r) == (name, rule) and dated <= at and action != "note"]
        last = max((dated for dated, _ in log), default=None)
        return last is not None and (last, "remove") not in log

    def covers(rule: str, url: str) -> bool:
        address = url.removeprefix("http://").rstrip("/") + "/"
        host = address.split("/")[0]
        return address.startswith(rule + "/") or "/" not in rule and host.endswith("." + rule)

    rules = {(n, r) for n, r, _, _ in entries}
    expected = {i: sorted({n for n, r in rules if covers(r, url) and active(n, r, at)}) for i, url, at in captures}
    got = url_lists.listed_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at int"),
                                    spark.createDataFrame(entries, "list string, rule string, action string, dated int"))
    assert {r["page_id"]: r["lists"] for r in got.collect()} == expected
    assert any(expected.values()) and not all(expected.values())


def test_conversations_that_no_other_continues(spark):
    # Made-up chat turns from a small stock, so that many logs begin alike.
    drawn = random.Random(6)
    stock = [("user", "a"), ("user", "b"), ("assistant", "a"), ("assistant", None)]
    logs = {c: tuple(drawn.choices(stock, k=drawn.randrange(1, 6))) for c in range(250)}
    turns = [(c, i, *t) for c, said in logs.items() for i, t in enumerate(said)]
    longer = {said[:n] for said in logs.values() for n in range(1, len(said))}
    expected = {(min(c for c in logs if logs[c] == said), len(said)) for said in set(logs.values()) if said not in longer}
    got = chats.complete_conversations(spark.createDataFrame(turns + turns[::9], "conv_id long, turn long, role string, text string"))
    assert {tuple(r) for r in got.select("conv_id", "n_turns").collect()} == expected


@pytest.mark.parametrize("sizes", [[5000, 40, 3000, 10, 900], [1000, 1000], [7], [10, 20, 10_000, 30, 40, 50, 60]])
def test_sources_at_three_times_their_size(spark, sizes):
    """Targets equal a repeated sharing-out, and what is taken comes within a document of them."""
    weights = {f"s{i}": i % 3 + 1 for i in range(len(sizes))}
    size = {f"s{i}": n for i, n in enumerate(sizes)}
    limited: dict[str, float] = {}
    while True:
        left, open_weight = sum(sizes) - sum(limited.values()), sum(w for s, w in weights.items() if s not in limited)
        target = limited | {s: left * w / open_weight for s, w in weights.items() if s not in limited}
        over = {s: 3.0 * size[s] for s in target if s not in limited and target[s] > 3 * size[s]}
        if not over:
            break
        limited |= over
    made, drawn = [], random.Random(1)
    for source, left in size.items():
        while left:
            n = min(left, drawn.randrange(1, 10))
            made.append((len(made), source, " ".join("w" * n)))
            left -= n
    docs = spark.createDataFrame(made, "doc_id long, source string, text string")
    got = {r["source"]: r["target"] for r in mixing.source_targets(docs.withColumn("size", F.size(F.split("text", " ")))).collect()}
    assert got == pytest.approx(target)
    taken = Counter()
    for r in mixing.mix_sources(docs).collect():
        taken[r["source"]] += len(r["text"].split())
    assert all(abs(taken[s] - target[s]) <= 5 for s in size)


def test_known_forms_of_secrets(spark):
    # Invented credentials, put together at random.
    drawn = random.Random(12)
    parts = ["password", "PassWd", "api_key", "apikey", "token", "secret", "\"", "'", " ", "  ", ":", "=", "= ", "abcdefgh", "Zx9/+-_.", "short",
             "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "00ff" * 8, "é", "日", "😀", "\n", "ſ"]
    texts = ["".join(drawn.choices(parts, k=drawn.randrange(60))) for _ in range(400)]
    forms = [("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 0, 16), ("hex", r"[0-9a-f]+", 0, 0, 32)]
    expected = {i: sorted((m.start(), place, m.end(), kind) for place, (kind, form, flags, group, least) in enumerate(forms)
                          for m in re.finditer(form, text, flags) if len(m[group]) >= least) for i, text in enumerate(texts)}
    got = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: [(s["start"], s["place"], s["end"], s["kind"]) for s in r["secrets"] if s["place"] < 3] for r in got.collect()} == expected
    assert sum(map(len, expected.values())) > 300


def test_recall_of_the_vector_index(spark):
    """Several blocks of vectors, of which only a part is ranked exactly."""
    drawn = np.random.default_rng(2)
    vectors = drawn.normal(size=(9000, 24)) + 1.5 * drawn.normal(size=(60, 24))[drawn.integers(0, 60, 9000)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_vectors.nearest_vectors(table, F.col("vec_id") % 90 == 0, 20).collect()}
    products = vectors[::90] @ vectors.T
    products[np.arange(100), np.arange(0, 9000, 90)] = -np.inf
    best = {(90 * q, int(i)) for q, near in enumerate(np.argsort(-products, axis=1)[:, :20]) for i in near}
    assert len(found) == len(best) == 2000
    assert len(found & best) / len(best) >= 0.9
