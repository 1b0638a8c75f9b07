"""Near-duplicate documents by order MinHash and banded alignment.

A text becomes the list of its five-word shingles, each labelled with how often
it has occurred before.  A signature hashes the two shingles that are smallest
under one hash function in the order in which they stand in the text, so texts
share signatures when they agree in edits, not only in vocabulary.  Texts that
share a signature are compared by aligning their words within a band, unless
other links already connect them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.components import connected_components
from daybook.llm.storage import read_table, stored
from daybook.session import share_code

WORDS = 5
#: Signatures of a text, and shingles in each.  With words changed at random, two texts of similarity 0.8 share
#: none in about 2 of 100 cases, and of similarity 0.85 in 2 of 1,000.
SIGNATURES = 24
PICKED = 2
#: Least share of shingles in common for texts to be aligned.  Scattered edits leave more of them at similarity 0.8.
COMMON_SHINGLES = 0.25
#: Most texts, and most shingles, of a block: texts under one signature that one task compares with each other.
BLOCK_TEXTS, BLOCK_SHINGLES = 512, 2_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.array([int.from_bytes(hashlib.sha256(bytes([i])).digest()[:8], "little") | 1 for i in range(SIGNATURES)], dtype="u8")


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def words(text: str | None) -> np.ndarray:
    """Hashes of the words in text order, case and punctuation aside."""
    found = re.findall(r"\w+", (text or "").lower())
    return pd.util.hash_array(np.array(found, dtype=object), categorize=False) if found else np.empty(0, dtype="u8")


def tell_repeats_apart(values: np.ndarray) -> np.ndarray:
    """``values`` in their order, changed where they have occurred before."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    starts = np.ones(len(values), dtype=bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    if starts.all():
        return values
    place = np.arange(len(values))
    occurrence = np.empty(len(values), dtype="u8")
    occurrence[order] = place - np.maximum.accumulate(np.where(starts, place, 0))
    return mix(values + occurrence * _SEEDS[0])


def shingles(hashes: np.ndarray) -> np.ndarray:
    """Hashes of the occurrence-labelled five-word shingles of ``words``, in text order.

    One to four words are one shingle; no words give none.
    """
    if not len(hashes):
        return hashes
    count = max(1, len(hashes) - WORDS + 1)
    found = np.zeros(count, dtype="u8")
    for i in range(min(WORDS, len(hashes))):
        found = mix(found + hashes[i : i + count])
    return tell_repeats_apart(found)


def signatures(labelled: np.ndarray) -> np.ndarray:
    """``SIGNATURES`` hashes, each of the ``PICKED`` smallest shingles in text order."""
    if not len(labelled):
        return np.empty(0, dtype="i8")
    values = mix(labelled[None, :] * _SEEDS[:, None])
    smallest = []
    for _ in range(min(PICKED, len(labelled))):
        smallest.append(values.argmin(axis=1))
        values[np.arange(SIGNATURES), smallest[-1]] = np.iinfo("u8").max
    found = _SEEDS.copy()
    for column in np.sort(smallest, axis=0):
        found = mix(found * _MIX + labelled[column])
    return found.view("i8")


def aligned_words(a: list[int], b: list[int], band: int) -> int:
    """The most words that stand in the same order in both texts, each at most about ``band`` places further on in one.

    The alignment of all starts of ``a`` with the start of ``b`` read so far is one
    number, with a 0 bit where one more word of ``a`` aligns one more word.
    Reading a word of ``b`` takes a few operations on that number.  Only the part of
    ``a`` near the place in ``b`` is kept in it.
    """
    matched, first, last, row = 0, 0, 0, 0
    for start in range(0, len(b), band):
        next_first, next_last = min(len(a), max(0, start - band)), min(len(a), start + 2 * band)
        passed = next_first - first
        matched += passed - (row & ((1 << passed) - 1)).bit_count()
        row = row >> passed | ((1 << next_last - last) - 1) << last - next_first
        first, last = next_first, next_last
        places: dict[int, int] = {}
        for i, word in enumerate(a[first:last]):
            places[word] = places.get(word, 0) | 1 << i
        inside = (1 << last - first) - 1
        for word in b[start : start + band]:
            hits = row & places.get(word, 0)
            if hits:
                row = (row + hits | row - hits) & inside
    return matched + last - first - row.bit_count()


def are_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> bool:
    """Whether the aligned words of two texts are at least ``threshold`` of all their words."""
    total = len(a) + len(b)
    if min(len(a), len(b)) * (1 + threshold) < threshold * total:
        return False
    # aligned words are no further apart than the others that ``threshold`` allows
    band = int(total * (1 - threshold) / (1 + threshold)) + 1
    matched = aligned_words(a.tolist(), b.tolist(), band)
    return matched >= threshold * (total - matched)


def words_in_common_order(a: np.ndarray, b: np.ndarray) -> int:
    """Words that the common ones of two texts' ``shingles`` align, 0 if those are not all in the same order.

    A shingle adds the words by which it lies behind the one before it in both texts.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(at_a)
    further = np.minimum(np.diff(at_a[order]), np.diff(at_b[order]))
    return WORDS + int(np.minimum(further, WORDS).sum()) if len(at_a) and (further > 0).all() else 0


class Index:
    """Which texts hold a value, for texts given as arrays of different values."""

    def __init__(self, texts: list[np.ndarray]):
        self.sizes = np.array([*map(len, texts)])
        values = np.concatenate(texts)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], np.repeat(np.arange(len(texts)), self.sizes)[order]

    def resembling(self, text: np.ndarray, threshold: float) -> np.ndarray:
        """For each text whether the values in common reach ``threshold`` of those of both."""
        starts = np.searchsorted(self.values, text, side="left")
        counts = np.searchsorted(self.values, text, side="right") - starts
        ends = np.cumsum(counts)
        at = np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts)
        common = np.bincount(self.owners[at], minlength=len(self.sizes))
        return common >= threshold * (self.sizes + len(text) - common)


class Block:
    """Texts, as ``words``, that are compared with each other or with visitors."""

    def __init__(self, texts: list[np.ndarray], groups: list[int]):
        self.texts, self.groups = texts, np.array(groups)
        self.shingles = [*map(shingles, texts)]
        self.by_shingle, self.by_word = Index(self.shingles), Index([*map(tell_repeats_apart, texts)])

    def links(self, text: np.ndarray, group: int, threshold: float) -> Iterator[int]:
        """A similar text of every other group that has one; those groups become one with ``group``."""
        own = shingles(text)
        possible = self.by_shingle.resembling(own, COMMON_SHINGLES) & (self.groups != group)
        if possible.any():  # no more words can align than there are in common
            possible &= self.by_word.resembling(tell_repeats_apart(text), threshold)
        for i in np.nonzero(possible)[0].tolist():
            if self.groups[i] == group:
                continue
            surely = min(words_in_common_order(own, self.shingles[i]), len(text))
            if surely >= threshold * (len(text) + len(self.texts[i]) - surely) or are_similar(text, self.texts[i], threshold):
                self.groups[self.groups == self.groups[i]] = group
                yield i


def block_links(rows: Iterator[tuple], threshold: float) -> Iterator[tuple[int, int]]:
    """Links of one block from its rows (signature, block, visits, node, root, text), visitors last.

    Only the members are held in memory.
    """
    nodes, texts, groups, block = [], [], [], None
    for _, _, visits, node, root, text in rows:
        if not visits:
            nodes.append(node)
            texts.append(words(text))
            groups.append(root)
            continue
        if not nodes:
            return
        block = block or Block(texts, groups)
        yield from ((node, nodes[i]) for i in block.links(words(text), root, threshold))
    if nodes and block is None:
        block = Block(texts, groups)
        for i, text in enumerate(texts):
            yield from ((nodes[i], nodes[j]) for j in block.links(text, block.groups[i], threshold))


def text_key(text: Column) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Classes of documents whose texts are linked by similarity of at least ``threshold``.

    Result, a row per input row: ``doc_id, text_key, class_id, kept``.
    ``class_id`` is the smallest doc_id of the class; ``kept`` marks its document.
    Equal texts are one class whatever their length, null and empty texts too.
    Rows without an id join the class of their text and are kept only where no
    row of the class has an id (``class_id`` is then null).  Repeated rows get equal results.

    Similarity is the share of words that stand in the same order in both
    texts, so 0.8 holds whenever at most a tenth of the words were changed,
    left out or added.  All similar texts that share a signature, and
    ``COMMON_SHINGLES`` of their shingles, end up in one class.  Texts under
    a signature are dealt over blocks of bounded size, and each block is
    compared within one task.  Where that leaves several classes under a
    signature, the texts outside the largest one visit the other blocks.
    So a group of n copies costs far less than n squared comparisons.
    """
    spark = documents.sparkSession
    share_code(spark)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(words(text)) for text in batch["text"]]
            yield batch[["doc_id", "text_key"]].assign(size=[*map(len, found)], signatures=[*map(signatures, found)])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    signed = stored(keyed.mapInPandas(sign, f"doc_id {id_type}, text_key string, size long, signatures array<long>"), "signatures")
    texts = stored(
        signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("signatures").alias("signatures"))
        .withColumn("node", F.monotonically_increasing_id()),
        "distinct-texts",
    )
    members = texts.select("node", "size", F.explode("signatures").alias("signature"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    same = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"same_{i}") for i in range(2)]
    shared = members.groupBy("signature").agg(F.count("*").alias("texts"), blocks.alias("blocks"), *same).filter("texts > 1")
    # signatures with the same texts count once
    shared = stored(shared.groupBy("texts", "blocks", "same_0", "same_1").agg(F.min("signature").alias("signature")), "shared-signatures")
    block = F.pmod(F.xxhash64("node", "signature"), F.col("blocks")).cast("int")
    members = stored(
        members.join(shared.select("signature", "blocks"), "signature").select("signature", "blocks", block.alias("block"), "node"),
        "signature-members",
    )
    candidates = members.select("node").distinct().join(texts, "node").select("node", F.col("text_key").alias("_key"), "first_id")
    bodies = stored(
        keyed.join(candidates, (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("node", "text").dropDuplicates(["node"]),
        "candidate-texts",
    )
    links = compare_blocks(members.select("signature", "block", F.lit(False).alias("visits"), "node", F.col("node").alias("root")), bodies, threshold)
    roots = connected_components(links)
    split = members.filter("blocks > 1")
    if not split.isEmpty():
        visits = stored(block_visits(split, roots, bodies), "block-visits")
        roots = connected_components(compare_blocks(visits, bodies, threshold).unionAll(roots.select("node", "root")))
    keys = texts.select("node", "text_key", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = F.min(F.struct(F.col("first_id").isNull().alias("no_id"), "first_id", "text_key"))
    classes = stored(keys.groupBy("root").agg(first.alias("first")), "text-classes")
    keys = stored(
        keys.join(classes, "root").select(F.col("text_key").alias("_key"), F.col("first.first_id").alias("class_id"), F.col("first.text_key").alias("_first")),
        "text-members",
    )
    return signed.join(keys, F.col("text_key") == F.col("_key")).select(
        "doc_id", "text_key", "class_id", (F.col("doc_id").eqNullSafe(F.col("class_id")) & (F.col("text_key") == F.col("_first"))).alias("kept")
    )


def block_visits(members: DataFrame, roots: DataFrame, bodies: DataFrame) -> DataFrame:
    """What is left to compare under signatures of several blocks, for ``compare_blocks``.

    Texts outside the largest class of a signature visit its other blocks, if
    they can be similar to any text at all.
    """
    members = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    members = stored(members, "split-members")
    classes = members.groupBy("signature", "root").agg(F.count("*").alias("texts"))
    largest = classes.groupBy("signature").agg(F.max(F.struct("texts", "root"))["root"].alias("largest"), F.count("*").alias("classes"))
    members = members.join(largest.filter("classes > 1"), "signature")
    outside = members.filter("root != largest")
    reaching = can_be_similar(bodies.join(members.select("node").distinct(), "node", "left_semi"))
    visits = (
        outside.join(reaching, "node", "left_semi")
        .withColumn("own", F.col("block")).drop("block")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).filter("block != own")
    )
    columns = ["signature", "block", "visits", "node", "root"]
    return members.withColumn("visits", F.lit(False)).select(columns).unionAll(visits.withColumn("visits", F.lit(True)).select(columns))


def can_be_similar(bodies: DataFrame) -> DataFrame:
    """The nodes of ``bodies`` that share at least ``COMMON_SHINGLES`` of their shingles with other texts there."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["node"]].assign(shingles=[shingles(words(text)).view("i8") for text in batch["text"]])

    single = bodies.mapInPandas(cut, "node long, shingles array<long>").select("node", F.explode("shingles").alias("shingle"))
    owners = single.groupBy("shingle").agg(F.min("node").alias("node"), F.count("*").alias("texts"))
    alone = owners.filter("texts = 1").groupBy("node").agg(F.count("*").alias("alone"))
    sizes = single.groupBy("node").agg(F.count("*").alias("size"))
    return sizes.join(alone, "node", "left").filter(F.col("size") - F.coalesce("alone", F.lit(0)) >= COMMON_SHINGLES * F.col("size")).select("node")


def compare_blocks(members: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b: two similar texts) that connect all similar texts of each block.

    ``members`` has ``signature, block, visits, node, root``; texts with equal
    ``root`` are connected already.  A block without visitors is compared within itself,
    and otherwise with its visitors only.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        found: list[tuple[int, int]] = []
        for _, texts in groupby(rows, key=itemgetter(0, 1)):
            found += block_links(texts, threshold)
            if len(found) > 10_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        yield pd.DataFrame(found, columns=["a", "b"], dtype="i8")

    # near copies compress so well that Spark takes their texts for a small table, which it would broadcast
    rows = members.join(bodies.hint("merge"), "node").select("signature", "block", "visits", "node", "root", "text")
    rows = rows.repartition("signature", "block").sortWithinPartitions("signature", "block", "visits", "node")
    return rows.mapInPandas(compare, "a long, b long")


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents that ``near_duplicates`` keeps, once each, with their columns."""
    classes = near_duplicates(documents, threshold)
    kept = stored(classes.filter("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")), "kept-documents")
    # whole rows in one column, so that no name of theirs can clash
    left = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), text_key(F.col("text")).alias("key"))
    left = left.join(kept.distinct(), (F.col("key") == F.col("kept_key")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    if not kept.groupBy("kept_id", "kept_key").count().filter("count > 1").isEmpty():  # repeated rows
        left = left.dropDuplicates(["id", "key"])
    return left.select("document.*")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of each document and whether it stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select("doc_id", "class_id", "kept")
