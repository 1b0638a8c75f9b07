"""Near copies: how many of all similar pairs are found, and what alignment counts."""

from __future__ import annotations

import random

from daybook.llm import near_duplicates

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, live_spans string, _key string, _position int, document int, position int, id int"


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def edited(text: list[str], share: float, draw: random.Random) -> list[str]:
    """``text`` with about ``share`` of its words changed, left out or doubled, all over."""
    return [word for old in text for word in (draw.choice([[f"x{draw.random()}"], [], [old, old]]) if draw.random() < share else [old])]


def test_most_pairs_of_high_edit_similarity_share_a_class(spark):
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = draw.choices(vocabulary, k=30)
    texts = []
    for _ in range(40):  # unrelated texts around a passage that all of them quote
        text = draw.choices(vocabulary, k=draw.randrange(70, 160))
        text[30:30] = passage
        texts += [text, *(edited(text, draw.uniform(0.01, 0.12), draw) for _ in range(2))]
    rows = [(i, " ".join(text), *[None] * 9) for i, text in enumerate(texts)]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCUMENT)).collect()}
    similar = found = 0
    for i, a in enumerate(texts):
        for j in range(i):
            if i // 3 != j // 3:
                assert classes[i] != classes[j]
            elif edit_distance(a, texts[j]) <= 0.1 * max(len(a), len(texts[j])):
                similar += 1
                found += classes[i] == classes[j]
    assert similar > 50 and found >= 0.98 * similar


def test_alignment_counts_common_words_in_order():
    draw = random.Random(3)
    for size in (1, 5, 40, 200):
        a = draw.choices(range(30), k=size)
        b = [draw.randrange(30) if draw.random() < 0.2 else x for x in a if draw.random() > 0.1] or [1]
        row = [0] * (len(b) + 1)
        for x in a:
            before = 0
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
        assert near_duplicates.aligned_words(a, b, size) == row[-1]
        assert near_duplicates.aligned_words(a, b, size // 4 + 1) <= row[-1]
    assert near_duplicates.aligned_words([*range(9)], [9, *range(9)], 1) == 9
