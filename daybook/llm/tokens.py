"""Token counts by a finite-state transducer compiled from a BPE vocabulary.

A byte-pair encoding of a word can be read from left to right: the tokens of a
prefix are the tokens of a shorter prefix and one last token, the only one that
no merge would have joined with its neighbour earlier.  States stand for word
prefixes, and each transition carries the change of the token count.  States
and transitions are compiled when a text first needs them.

White space ends every word, so the map that a chunk of text applies to the
state before it is short: what it adds to an open word, the tokens after that,
and the word that it leaves open.  Such maps compose in any grouping.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm.storage import read_table
from daybook.session import share_code
from daybook.sources.tables import shuffle_partitions

#: White space at which texts are cut; every pre-tokeniser here ends words there.
BLANKS = "\t\n\r"


#: Above the rank of every merge.
NEVER = 1 << 40


class ChunkMap(NamedTuple):
    """What a chunk does to the state before it: ``head`` goes on with the word open there, ``tokens``
    counts the whole words after it, ``tail`` is left open.  Without a blank all is head and tail is None."""

    head: str
    tokens: int
    tail: str | None


class Transducer:
    """Token counts of single pre-tokenised words.

    A state holds what later tokens can depend on: every suffix of the word so
    far that begins some token, with the last token before it and the count up
    to there, relative to the count of the whole prefix.  Words that agree in
    this share the state.  ``steps[state][symbol]`` is the next state and the
    change of the count.  All is compiled anew after ``most_states`` states,
    which bounds the memory and changes no result.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str, most_states: int = 200_000):
        self.vocabulary, self.word_end, self.most_states = vocabulary, word_end, most_states
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.halves = {left + right: (left, right) for left, right in reversed(merges)}
        self.beginnings = {token[:n] for token in vocabulary for n in range(1, len(token) + 1)}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.clear()

    def clear(self) -> None:
        self.borders: dict[tuple[str, str], bool] = {}
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stood at the token's left (0) or right (1) edge while it was merged, each with the rank of the merge that ended it."""
        if (token, side) not in self.edges:
            pair = self.halves.get(token)
            inner = self.edge(pair[side], side) if pair else []
            self.edges[token, side] = [(token, NEVER), *((t, min(ends, self.ranks[pair])) for t, ends in inner)]
        return self.edges[token, side]

    def stays(self, left: str, right: str) -> bool:
        """Whether no merge across the border of two tokens comes before those that made them."""
        key = (left, right)
        if key not in self.borders:
            rights, rank_of = self.edge(right, 0), self.ranks.get
            self.borders[key] = True
            for a, a_ends in self.edge(left, 1):
                for b, b_ends in rights:
                    rank = rank_of((a, b), NEVER)
                    if rank < a_ends and rank <= b_ends and rank != NEVER:
                        self.borders[key] = False
        return self.borders[key]

    def compile(self, state: int, symbol: str) -> tuple[int, int]:
        """Add the transition from ``state`` over ``symbol``."""
        begun = [(suffix + symbol, last, count) for suffix, last, count in self.states[state]]
        token, emitted = next(
            (text, count + 1) for text, last, count in begun if text in self.vocabulary and (not last or self.stays(last, text))
        )
        target = (*((text, last, count - emitted) for text, last, count in begun if text in self.beginnings), ("", token, 0))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
            self.steps.append({})
        self.steps[state][symbol] = number, emitted
        return number, emitted

    def tokens(self, word: str) -> int:
        """Token count of a word given as byte-level symbols."""
        if len(self.states) >= self.most_states:
            self.clear()
        state = total = 0
        for symbol in (*word[:-1], word[-1] + self.word_end):
            state, emitted = self.steps[state].get(symbol) or self.compile(state, symbol)
            total += emitted
        return total


class WordCounts(dict):
    """Token counts of blank-delimited pieces of text, worked out when first asked for."""

    #: A word of ASCII letters and the marks behind it: two words for every tokenizer here.
    PLAIN = re.compile(r"([A-Za-z]*)([!-/:-@\[-`{-~]*)")

    def __init__(self, definition: str, most_words: int = 700_000):
        parts = json.loads(definition)
        model = parts["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.transducer = Transducer(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        tokenizer = Tokenizer.from_str(definition)
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self.special = re.compile("|".join(re.escape(token["content"]) for token in parts["added_tokens"]) or "(?!)")
        self.most_words = most_words

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most_words:
            self.clear()
        if plain := self.PLAIN.fullmatch(piece):
            lowered = piece.lower()
            count = self[lowered] if lowered != piece else sum(self.transducer.tokens(word) for word in plain.groups() if word)
        else:
            parts = self.special.split(piece)
            count = len(parts) - 1
            for text in filter(None, parts):
                words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
                count += sum(self.transducer.tokens(word) for word, _ in words)
        if len(piece) < 100:
            self[piece] = count
        return count


@lru_cache(maxsize=2)
def word_counts(definition: str) -> WordCounts:
    return WordCounts(definition)


def chunk_map(text: str, counts: WordCounts) -> ChunkMap:
    for blank in BLANKS:
        text = text.replace(blank, " ")
    head, *pieces = text.split(" ")
    return ChunkMap(head, sum(map(counts.__getitem__, pieces[:-1])), pieces[-1] if pieces else None)


def compose(maps: list[ChunkMap], counts: WordCounts) -> ChunkMap:
    """The map of consecutive chunks, composed pair by pair as in a parallel prefix scan."""
    while len(maps) > 1:
        pairs = [join(a, b, counts) for a, b in zip(maps[::2], maps[1::2], strict=False)]
        maps = pairs + maps[len(pairs) * 2 :]
    return maps[0]


def join(first: ChunkMap, second: ChunkMap, counts: WordCounts) -> ChunkMap:
    if first.tail is None:
        return second._replace(head=first.head + second.head)
    if second.tail is None:
        return first._replace(tail=first.tail + second.head)
    return ChunkMap(first.head, first.tokens + counts[first.tail + second.head] + second.tokens, second.tail)


def total_tokens(whole: ChunkMap, counts: WordCounts) -> int:
    """Tokens of a text from the map of all its chunks."""
    return counts[whole.head] + whole.tokens + counts[whole.tail or ""]


def count_tokens(documents: DataFrame, tokenizer_file: str, chunk_chars: int = 1 << 18) -> DataFrame:
    """Add ``n_tokens`` to (doc_id, text): what the tokenizer gives for the whole text.

    ``tokenizer_file`` is a JSON definition of a BPE whose words end at white
    space.  Longer texts than ``chunk_chars`` are cut into chunks of that size,
    which are mapped in tasks of their own; only the short maps come together again.
    Null and empty texts have no tokens.  Result: ``doc_id, n_bytes, n_tokens``.
    """
    spark = documents.sparkSession
    share_code(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())

    def count_short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = word_counts(definition.value)
        for batch in batches:
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=[total_tokens(chunk_map(text, counts), counts) for text in batch["text"]])

    def map_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = word_counts(definition.value)
        for batch in batches:
            maps = pd.DataFrame([chunk_map(chunk, counts) for chunk in batch.pop("chunk")], columns=ChunkMap._fields, index=batch.index)
            yield pd.concat([batch, maps], axis=1)

    def compose_text(chunks: pd.DataFrame) -> pd.DataFrame:
        counts = word_counts(definition.value)
        chunks = chunks.sort_values("at")
        maps = [ChunkMap(head, tokens, tail) for head, tokens, tail in zip(chunks["head"], chunks["tokens"], chunks["tail"], strict=True)]
        return chunks[["doc_id", "n_bytes"]].head(1).assign(n_tokens=total_tokens(compose(maps, counts), counts))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    counted = f"doc_id {id_type}, n_bytes long, n_tokens long"
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    short = rows.filter(F.length("text") <= chunk_chars).mapInPandas(count_short, counted)
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk_chars).cast("int"))
    chunks = F.transform(starts, lambda i: F.substring("text", i * chunk_chars + 1, F.lit(chunk_chars)))
    long = (
        rows.filter(F.length("text") > chunk_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "n_bytes", F.posexplode(chunks).alias("at", "chunk"))
        .repartition(shuffle_partitions(spark))
        .mapInPandas(map_chunks, f"row long, doc_id {id_type}, n_bytes long, at int, head string, tokens long, tail string")
        .groupBy("row").applyInPandas(compose_text, counted)
    )
    return short.unionAll(long)


def token_counts_query(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
