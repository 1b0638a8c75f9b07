"""Exact duplicates by Grace hashing: whole texts are compared, in tables that fit a task's memory.

Each input task first merges its own copies, so a text held by a third of all
rows is sent on once a task.  The texts left are dealt over buckets by hash.
A bucket too large for one table is written out and split by another hash,
until every bucket fits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.storage import read_table, stored
from daybook.session import share_code
from daybook.sources.tables import shuffle_partitions

MIB = 1024 * 1024
#: Most buckets of the first split; larger ones are split further.
FIRST_BUCKETS = 10_000


def exact_duplicates(documents: DataFrame, table_bytes: int = 64 * MIB) -> DataFrame:
    """Groups of rows with identical ``text``, a result row per input row.

    Result: ``doc_id, keep_id, group_size, kept, text_sha256``.  The row with
    the largest doc_id of a group stays.  Null texts count as empty; nothing
    else is normalised.  Repeated rows get equal results.  Rows without an id
    stay only where no row of their group has one (``keep_id`` is then null).

    ``table_bytes`` bounds the texts that a task's table holds.  Python's
    dict is that table: open addressing, hashes first, then whole contents.
    """
    share_code(documents.sparkSession)

    def merge_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Names the first row that holds each text; only that row carries it on."""
        names = count(TaskContext.get().partitionId() << 40)
        table: dict[bytes, int] = {}
        held = 0
        for batch in batches:
            rows = []
            for text in batch["text"]:
                holder = table.get(text)
                if holder is not None:
                    rows.append((holder, None, None, None, None))
                    continue
                if held + len(text) > table_bytes:  # texts seen again later are merged by the buckets
                    table.clear()
                    held = 0
                held += len(text)
                holder = table[text] = next(names)
                digest = hashlib.sha256(text)
                rows.append((holder, int.from_bytes(digest.digest()[:8], "little", signed=True), len(text), digest.hexdigest(), text))
            found = pd.DataFrame(rows, columns=["holder", "hash", "size", "text_sha256", "text"]).astype({"hash": "Int64", "size": "Int64"})
            yield pd.concat([batch[["doc_id"]], found], axis=1)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = stored(
        documents.select("doc_id", text.alias("text"))
        .mapInPandas(merge_copies, f"doc_id {id_type}, holder long, hash long, size long, text_sha256 string, text binary"),
        "texts-by-task",
    )
    owners = text_owners(rows.filter("text is not null").select("holder", "hash", "size", "text"), table_bytes)
    holders = rows.groupBy("holder").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("copies"), F.max("text_sha256").alias("text_sha256"))
    holders = stored(holders.join(owners, "holder"), "text-holders")
    groups = holders.groupBy("owner").agg(F.max("last_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    holders = holders.join(groups, "owner").select("holder", "keep_id", "group_size", "text_sha256")
    return rows.select("doc_id", "holder").join(holders, "holder").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def text_owners(texts: DataFrame, table_bytes: int) -> DataFrame:
    """For each ``holder`` of a text the ``owner``: one holder for all equal texts.

    ``texts`` has ``holder, hash, size, text``.  Buckets whose texts may not fit a
    table are stored and split again; one that holds a single hash is equal
    texts, of which the table keeps one.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table: dict[bytes, int] = {}
        for batch in batches:
            yield pd.DataFrame({"holder": batch["holder"], "owner": [table.setdefault(t, h) for t, h in zip(batch["text"], batch["holder"], strict=True)]})

    size = texts.agg(F.sum("size")).first()[0] or 0
    # several buckets a table, so that few of them need another split, and a task for every core
    buckets = max(shuffle_partitions(texts.sparkSession), min(FIRST_BUCKETS, 4 * size // table_bytes))
    pending = texts.withColumn("bucket", F.pmod("hash", F.lit(buckets)).cast("int"))
    found = []
    while True:
        sizes = pending.groupBy("bucket").agg(F.sum("size").alias("size"), (F.min("hash") != F.max("hash")).alias("splits"))
        parts = F.ceil(2 * F.col("size") / table_bytes).cast("int")
        large = stored(sizes.filter(f"size > {table_bytes} and splits").select("bucket", parts.alias("parts")), "large-buckets")
        total = large.agg(F.sum("parts")).first()[0]
        fitting = pending.join(large, "bucket", "left_anti") if total else pending
        links = fitting.select("holder", "text", "bucket").repartitionById(buckets, "bucket").mapInPandas(compare, "holder long, owner long")
        found.append(stored(links, "text-owners"))
        if not total:
            return reduce(DataFrame.unionAll, found)
        before = F.sum("parts").over(Window.orderBy("bucket")) - F.col("parts")
        large = large.select("bucket", before.alias("before"), "parts")
        split = (F.col("before") + F.pmod(F.xxhash64("hash", F.lit(len(found))), "parts")).cast("int")
        pending = stored(pending.join(large, "bucket").select("holder", "hash", "size", "text", split.alias("bucket")), "split-buckets")
        buckets = total


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of identical texts of each document, and whether it stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
