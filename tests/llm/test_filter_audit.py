"""The filter audit against filters applied one document at a time, in all 120 orders."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from daybook.llm.filter_audit import filter_audit, shapley_shares

SCHEMA = "doc_id long, text string, lang string, failed string"
LABELS = "doc_id long, quality int, toxic int"


def failures(doc_id: int, texts: dict[int, str]) -> set[str]:
    text = texts[doc_id]
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(other == text and i < doc_id for i, other in texts.items()),
    }.items() if failed}


def test_audit_equals_filtering_in_every_order(spark):
    draw = random.Random(2)
    odd = [None, "", " ", "\x1c \x85", "É" * 40, " \t\x0b\x0c\r\n"]
    some = [" ".join(draw.choice(["w", f"w{draw.randrange(900)}", "É", "Up" * draw.randrange(2), "#" * (draw.random() < 0.002)]) for _ in range(draw.choice([50, 250]))) for _ in range(60)]
    many = [" ".join(f"v{i}-{k}" for k in range(220)) for i in range(20)]
    rows = [(i, draw.choice(odd + some + many), draw.choice(["en", "de", None]), "clash") for i in range(240)]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 240, 2)] + [(9999, 1, 1)]
    texts = {i: text or "" for i, text, *_ in rows}
    failed = {i: failures(i, texts) for i in texts}
    assert {f for fails in failed.values() for f in fails} == set("ABCDE")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    want, shares = {}, Counter()
    for part in ("en", "de", ""):
        ids = {i for i, _, lang, _ in rows if (lang or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                fails = {i for i in ids if name in failed[i]}
                here = left & fails
                left -= here
                shares[part, name] += len(here)
                want[part, order, step] = (len(left), len(here), len(fails - here), sum(failed[i] == {name} for i in ids), len(here & good), len(here & toxic))
    found = filter_audit(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(labels, LABELS)).collect()
    assert len(found) == len(want) == 3 * 120 * 5
    for r in found:
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == want[r.part, r.filter_order, r.step]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_rows_without_an_id_repeat_nothing(spark):
    rows = [(None, "x", "en", ""), (None, "x", "en", ""), (1, "x", "en", ""), (2, "x", "en", ""), (2, "x", "en", "")]
    labels = spark.createDataFrame([], LABELS)
    first = filter_audit(spark.createDataFrame(rows, SCHEMA), labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (first.removed, first.kept) == (2, 3)
    assert filter_audit(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_shares_of_nothing():
    assert shapley_shares([0] * 32) == [0] * 5
