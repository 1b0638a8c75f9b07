"""Exact duplicates against a plain dictionary of whole texts, in one table and in many split buckets."""

from __future__ import annotations

import hashlib
import random

import pytest

from daybook.llm.exact_duplicates import exact_duplicates

SCHEMA = "doc_id long, text string, holder string, bucket int"


@pytest.mark.parametrize("table_bytes", [1 << 26, 20_000, 4_000])
def test_groups_equal_a_dictionary(spark, table_bytes):
    draw = random.Random(5)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "hot text " * 30]
    texts += ["".join(draw.choices("xyz ", k=draw.randrange(60))) for _ in range(300)] + ["long " * 2_000, "long " * 2_000 + "."]
    rows = [(i, "hot text " * 30 if i % 3 == 0 else texts[draw.randrange(len(texts))], "clash", i) for i in range(1500)]
    rows += [(i + 1500, text, "clash", 0) for i, text in enumerate(texts)]
    groups: dict[str, list[int]] = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    documents = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = exact_duplicates(documents, table_bytes).collect()
    assert len(found) == len(rows)
    of = {doc_id: text or "" for doc_id, text, *_ in rows}
    for row in found:
        group = groups[of[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (max(group), len(group), row.doc_id == max(group))
        assert row.text_sha256 == hashlib.sha256(of[row.doc_id].encode()).hexdigest()


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, "x", "", 0), (3, "x", "", 0), (3, "x", "", 0), (None, "alone", "", 0)]
    found = {tuple(r)[:4] for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {(None, 3, 3, False), (3, 3, 3, True), (None, None, 1, True)}
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
