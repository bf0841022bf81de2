"""The filter audit against a walk over every order, on documents made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from fleetflow.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, part string, failed string, n_words long"


def made_up() -> list[tuple]:
    drawn = random.Random(7)
    texts = [None, "", " \t\n", "é ü 日本", "ONE two"]
    for i in range(60):
        size = drawn.choice([30, 198, 199, 200, 201, 400])
        kinds = drawn.choice([5, size // 2, size // 2 + 1, size])
        text = " ".join(f"w{j % kinds}" for j in range(size))
        texts.append(text + drawn.choice(["", "", " a|b", " #", " " + "ABC" * (size // 40), "  Upper"]))
    texts += texts[5:25] + [texts[6]] * 10
    rows = [(i, text, f"s{i % 3}" if i % 4 else None) for i, text in enumerate(texts)]
    return [*rows, rows[9], (None, texts[9], "s1"), (None, None, None)]


def failed(row: tuple, rows: list[tuple]) -> str:
    text = row[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    same = [r[0] for r in rows if r[0] is not None and (r[1] or "") == text]
    tests = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
             bool(re.search(r"[#$%&*|]", text)), row[0] is not None and min(same) < row[0]]
    return "".join(f for f, t in zip("ABCDE", tests, strict=True) if t)


def test_failed_filters_and_interactions(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COMMON_WORDS", 30)
    rows = made_up()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 60, 3)}
    docs = spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA)
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(3, None, None), (None, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    tested = filter_audit.failed_filters(docs)
    sets = {i: failed(row, rows) for i, row in enumerate(rows)}
    assert sorted((str(r["doc_id"]), r["failed"], r["n_words"]) for r in tested.collect()) == sorted(
        (str(row[0]), sets[i], len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or ""))) for i, row in enumerate(rows))

    expected = {}
    for order in map("".join, permutations("ABCDE")):
        left = set(sets)
        for step, letter in enumerate(order, 1):
            gone = {i for i in left if letter in sets[i]}
            for part in ("", "s0", "s1", "s2"):
                mine = {i for i, row in enumerate(rows) if (row[2] or "") == part}
                lost = [labels.get(rows[i][0], (0, 0)) for i in gone & mine]
                expected[part, order, step] = [
                    len((left - gone) & mine), len(gone & mine), sum(letter in sets[i] for i in mine - left),
                    sum(sets[i] == letter for i in mine), sum(m[0] == 1 for m in lost), sum(m[1] for m in lost)]
            left -= gone
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.interactions(tested, marks).collect()}
    assert {key: row[:6] for key, row in got.items()} == expected
    for part in ("", "s0", "s1", "s2"):
        for letter in "ABCDE":
            steps = [key for key in got if key[0] == part and key[1][key[2] - 1] == letter]
            assert {got[key][6] for key in steps} == {sum(expected[key][1] for key in steps)}


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.interactions(filter_audit.failed_filters(none), labels).count() == 0
