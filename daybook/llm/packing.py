"""Packing documents into training windows together with their lexical neighbours.

Whole windows are cut from the start of each document.  The rest of it joins a
shard with documents that hold the same rare tokens.  In a shard, a BM25 index
over token ids returns the unused neighbours of a seed, which fill its window;
the one that does not fit is cut, and what is left of it seeds the next window.
Documents with training positions only meet those of the same stretch of the
training, so that the order of the mix and the time between repeats survive.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.storage import read_table, stored
from daybook.session import share_code
from daybook.sources.tables import shuffle_partitions

#: How byte-level BPE splits texts into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: BM25's saturation of repeated terms and its weight of the length.
K1, B = 1.2, 0.75
#: Rarest tokens of a seed that are looked up.
QUERY_TOKENS = 16
#: Rarest tokens by which documents are sorted into shards, and the documents that must hold such a token: one
#: that only a few hold would part its documents from their other neighbours.
SHARD_TOKENS, SHARD_TOKEN_DOCUMENTS = 3, 50
#: Equal parts of the training whose documents are packed apart.
STRETCHES = 32
#: Bits of a sequence_id below its stretch: 25 for the partition and 33 for the sequences in it.
STRETCH_BITS = 58
#: Token ids that a task packs, in many shards.
PARTITION_BYTES = 128 * 1024 * 1024


class Vocabulary:
    """Token ids of whole texts by a byte-level BPE."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"]: token["id"] for token in parts["added_tokens"]}
        ranks = {bytes(map(to_byte.get, t)): i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.type = np.dtype("<u2" if self.encoding.n_vocab <= 1 << 16 else "<u4")
        self.definition = definition

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").astype(self.type)
        except ValueError:  # a million blanks in a row are too many for its regular expressions
            return np.array(Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids, dtype=self.type)


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


def checksum(ids: np.ndarray) -> int:
    return crc32(ids.astype("<u4").tobytes())


class Index:
    """BM25 over the token ids of a shard's documents."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray):
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        self.queries = [tokens[np.argsort(-rarity[tokens], kind="stable")[:QUERY_TOKENS]] for tokens, _ in counted]
        sizes = np.array([len(ids) for ids in documents], dtype="f8")
        tokens = np.concatenate([tokens for tokens, _ in counted])
        counts = np.concatenate([counts for _, counts in counted])
        owners = np.repeat(np.arange(len(documents)), [len(tokens) for tokens, _ in counted])
        weights = rarity[tokens] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[owners] / sizes.mean()))
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owners, self.weights = tokens[order], owners[order], weights[order]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents, best match first; those without a common token come last."""
        starts = np.searchsorted(self.tokens, self.queries[seed], side="left")
        ends = np.searchsorted(self.tokens, self.queries[seed], side="right")
        found = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends, strict=True)])
        scores = np.bincount(self.owners[found], weights=self.weights[found], minlength=len(unused))
        left = np.nonzero(unused)[0]
        return left[np.argsort(-scores[left], kind="stable")]


def fill_windows(documents: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, window number, offset) of the pieces that fill the windows, all but the last to the end."""
    index = Index(documents, rarity)
    unused = np.ones(len(documents), dtype=bool)
    number, seed, start = 0, 0, 0
    while seed is not None:
        unused[seed] = False
        piece, filled, waiting = seed, 0, None
        while True:
            length = min(len(documents[piece]) - start, window - filled)
            yield piece, start, length, number, filled
            filled, start = filled + length, start + length
            if start < len(documents[piece]):
                break  # the window is full and this document seeds the next
            piece, start = None, 0
            if filled == window:
                break
            waiting = iter(index.neighbours(seed, unused)) if waiting is None else waiting
            if (piece := next(waiting, None)) is None:
                return
            piece = int(piece)
            unused[piece] = False
        number += 1
        seed = piece if piece is not None else next(iter(np.nonzero(unused)[0].tolist()), None)


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, with_ids: bool = False, shard: int = 1000, position: str | None = None) -> DataFrame:
    """Pieces of all documents, packed into sequences of ``window`` tokens.

    A document is its token ids (``tokenizer_file`` defines a byte-level BPE) and
    ``end_id``; a null text is only that.  Every id is in exactly one piece.
    Result: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``
    and, if asked for, ``ids`` (little-endian, two bytes each for vocabularies of
    up to 65,536, else four).  Only the last sequence of each shard of about
    ``shard`` documents is short and needs padding.  Rows are packed one by one
    whatever their doc_id.

    Only the ``QUERY_TOKENS`` rarest tokens of a seed are looked up.  ``position`` names a column with training positions from 0 to 1 (null counts
    as 0).  Then no sequence mixes documents of different ``STRETCHES`` of the
    training, sequences of earlier stretches have smaller ids, and the last
    sequence of each stretch in a shard is short too.
    """
    spark = documents.sparkSession
    share_code(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"]
    stretch = F.lit(0) if position is None else F.coalesce(F.least(F.floor(F.col(position) * STRETCHES), F.lit(STRETCHES - 1)), F.lit(0))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = vocabulary(definition.value)
        for batch in batches:
            pieces = []
            for doc_id, text, part in zip(batch["doc_id"], batch["text"], batch["stretch"], strict=True):
                ids = np.append(words.ids(text or ""), words.type.type(end_id))
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    whole = len(piece) == window
                    pieces.append((doc_id, start, len(piece), checksum(piece) if whole else 0, len(ids), piece.tobytes() if with_ids or not whole else None, part))
            yield pd.DataFrame(pieces, columns=[*columns, "stretch"])

    pieces = stored(
        documents.select("doc_id", "text", stretch.cast("long").alias("stretch"))
        .mapInPandas(cut, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary, stretch long")
        .withColumn("piece", F.monotonically_increasing_id()),
        "token-pieces",
    )
    rests = pieces.filter(F.col("length") < window)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, documents_with = vocabulary(definition.value), np.zeros(1, dtype="i8")
        documents_with = np.zeros(words.encoding.n_vocab, dtype="i8")
        for batch in batches:
            for ids in batch["ids"]:
                documents_with[np.unique(np.frombuffer(ids, dtype=words.type))] += 1
        tokens = np.nonzero(documents_with)[0]
        yield pd.DataFrame({"token": tokens, "documents": documents_with[tokens]})

    # at most one row for each token of the vocabulary reaches the driver
    frequency = rests.select("ids").mapInPandas(count, "token long, documents long").groupBy("token").agg(F.sum("documents").alias("documents")).toPandas()
    total, size = rests.agg(F.count("*"), F.coalesce(F.sum(F.length("ids")), F.lit(0))).first()
    # by bytes on a large corpus; on a small one as many as have a shard to fill, up to the session's usual number
    partitions = max(1, size // PARTITION_BYTES, min(shuffle_partitions(spark), total // shard))
    known = vocabulary(definition.value)
    counts = np.zeros(known.encoding.n_vocab)
    counts[frequency["token"]] = frequency["documents"]
    rarity = spark.sparkContext.broadcast(np.log1p((total - counts + 0.5) / (counts + 0.5)))
    type_ = known.type

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sort key that brings documents with the same rare tokens together: their rarest shared tokens, 21 bits each."""
        for batch in batches:
            keys = []
            for ids in batch["ids"]:
                tokens = np.unique(np.frombuffer(ids, dtype=type_))
                tokens = tokens[counts[tokens] >= SHARD_TOKEN_DOCUMENTS]
                rarest = tokens[np.argsort(counts[tokens], kind="stable")[:SHARD_TOKENS]].tolist()
                keys.append(sum(token << 21 * (SHARD_TOKENS - 1 - i) for i, token in enumerate(rarest)))
            yield batch.assign(route=keys)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Packs the documents of a partition shard by shard, holding one shard at a time."""
        rows = (row for batch in batches for row in batch[["stretch", "doc_id", "start", "doc_tokens", "ids"]].itertuples(index=False, name=None))
        first = TaskContext.get().partitionId() << 33
        for part, near in groupby(rows, key=itemgetter(0)):
            while documents := [*islice(near, shard)]:
                texts = [np.frombuffer(ids, dtype=type_) for *_, ids in documents]
                packed, number = [], 0
                for i, begin, length, number, offset in fill_windows(texts, rarity.value, window):
                    _, doc_id, start, doc_tokens, _ = documents[i]
                    ids = texts[i][begin : begin + length]
                    packed.append((doc_id, start + begin, length, checksum(ids), doc_tokens, ids.tobytes() if with_ids else None, (part << STRETCH_BITS) + first + 2 * number, offset))
                yield pd.DataFrame(packed, columns=[*columns, "sequence_id", "offset"])
                first += 2 * (number + 1)

    base = f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    packed = (
        rests.select("piece", "doc_id", "start", "doc_tokens", "ids", "stretch")
        .mapInPandas(route, f"piece long, doc_id {id_type}, start long, doc_tokens long, ids binary, stretch long, route long")
        .repartitionByRange(partitions, "stretch", "route", "piece").sortWithinPartitions("stretch", "route", "piece")
        .mapInPandas(pack, base + ", sequence_id long, offset long")
    )
    number = F.shiftleft("stretch", STRETCH_BITS) + 2 * F.col("piece") + 1
    whole = pieces.filter(F.col("length") == window).select(*columns, number.alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed = whole.unionAll(packed)
    return packed if with_ids else packed.drop("ids")


def packing_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents packed into sequences of 2,048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
