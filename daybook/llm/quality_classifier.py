"""Quality classifier by co-training on a document's text and on its page metadata.

Two classifiers see different sides of a document.  Over a few rounds, each
labels the unlabelled documents that it is sure about for the other one.  Labels
held back from both calibrate and combine their scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.storage import read_table, stored
from daybook.session import share_code

#: Hashed pairs of neighbouring bytes in the text view, and hashed sources and languages in the metadata view.
PAIRS, NAMES = 256, 32
#: Width and number of the steps in which distances from an even chance are counted.
BIN, BINS = 0.02, 5000


def text_view(text: str) -> np.ndarray:
    """Which bytes follow each other, how long words are and how often they repeat."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype="u1").astype("u4")
    pairs = (raw[:-1] * 257 + raw[1:]) * np.uint32(2654435761) >> np.uint32(24)
    counts = np.sqrt(np.bincount(pairs, minlength=PAIRS) / max(1, len(pairs)))
    words = text.split()
    distinct = len(set(words)) / max(1, len(words)) ** 0.9
    upper = sum(map(str.isupper, words)) / max(1, len(words))
    return np.array([*counts, distinct, upper, len(words) / max(1, len(text)), not words], dtype="f4")


def page_view(text: str, lang: str | None, source: str | None) -> np.ndarray:
    """Size, line layout, language and source."""
    lines = text.count("\n") + 1
    names = np.zeros(NAMES, dtype="f4")
    for kind, name in (("lang", lang), ("source", source)):
        names[crc32(f"{kind}={name}".encode()) % NAMES] += 1
    return np.array([*names, np.log1p(len(text)), np.log1p(lines), np.log1p(len(text) / lines)], dtype="f4")


def views(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = [text or "" for text in batch["text"]]
    pages = [page_view(*row) for row in zip(texts, batch["lang"], batch["source"], strict=True)]
    return np.array([*map(text_view, texts)]), np.array(pages)


class Logistic:
    """Ridge-penalised logistic regression on standardised columns, fitted by Newton steps from sums over the rows."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        self.mean, self.scale = mean, scale
        self.weights = np.zeros(len(mean) + 1)

    def rows(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([(x - self.mean) / self.scale, np.ones((len(x), 1))])

    def raw_logit(self, x: np.ndarray) -> np.ndarray:
        return self.rows(x) @ self.weights

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.raw_logit(x), -12, 12)

    def sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Curvature and, in the last column, gradient of the rows' loss."""
        rows = self.rows(x)
        p = probability(rows @ self.weights)
        return np.column_stack([(rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows, rows.T @ (p - y)])

    def step(self, sums: np.ndarray, penalty: float = 1.0) -> None:
        ridge = penalty * np.eye(len(self.weights))
        ridge[-1, -1] = 1e-3
        self.weights = self.weights - np.linalg.solve(sums[:, :-1] + ridge, sums[:, -1] + ridge @ self.weights)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 12) -> Logistic:
        for _ in range(steps):
            self.step(self.sums(x, y))
        return self


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def moments(*seen: np.ndarray) -> np.ndarray:
    """Number of rows, then sums and sums of squares of each view's columns."""
    return np.concatenate([[len(seen[0])], *[part for x in seen for part in (x.sum(0, dtype="f8"), np.square(x, dtype="f8").sum(0))]])


def handed_labels(x: np.ndarray, handovers: list[tuple[Logistic, float]]) -> np.ndarray:
    """1 or -1 by the first teacher whose logit is at least as far from 0 as its limit, else 0."""
    labels = np.zeros(len(x))
    for teacher, least in handovers:
        logit = teacher.raw_logit(x)
        labels = np.where((labels == 0) & (np.abs(logit) >= least), np.sign(logit), labels)
    return labels


def co_train(labelled: tuple[np.ndarray, np.ndarray], good: np.ndarray, pool: Callable[[Callable], np.ndarray], rounds: int = 3, sure: float = 0.98, steps: int = 6) -> tuple[Logistic, Logistic, Logistic]:
    """Classifiers of the two views and of their combination.

    ``pool(f)`` adds up the vectors ``f(text view, page view)`` over all unlabelled
    documents.  Every fourth labelled row is held back to calibrate.  In each round
    a view hands the other the tenth of the pool that it is surest about, above
    probability ``sure``; a document is handed over once.  Together they weigh no
    more than the labelled rows, however large the pool is.
    """
    held = np.arange(len(good)) % 4 == 0
    if len(np.unique(good[held])) < 2 or len(np.unique(good[~held])) < 2:
        held = np.zeros(len(good), dtype=bool)
    judges = held if held.any() else ~held
    own, answers = [view[~held] for view in labelled], good[~held].astype("f8")
    in_pool = pool(moments)
    total = in_pool + moments(*own)
    scales, at = [], 1
    for x in own:
        mean, square = total[at : at + x.shape[1]] / total[0], total[at + x.shape[1] : at + 2 * x.shape[1]] / total[0]
        scales.append((mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-3))
        at += 2 * x.shape[1]
    models = [Logistic(*scale).fit(x, answers) for scale, x in zip(scales, own, strict=True)]
    handovers: list[list[tuple[Logistic, float]]] = [[], []]  # by teacher
    for _ in range(rounds if in_pool[0] else 0):

        def sureness(*seen: np.ndarray, models=models, handovers=handovers) -> np.ndarray:
            """How many documents that were not handed over have which distance from 0."""
            far = [np.abs(m.raw_logit(x))[handed_labels(x, h) == 0] for m, x, h in zip(models, seen, handovers, strict=True)]
            return np.concatenate([np.bincount(np.minimum(f / BIN, BINS - 1).astype("i8"), minlength=BINS) for f in far]).astype("f8")

        for teacher, counts in enumerate(pool(sureness).reshape(2, BINS)):
            above = np.cumsum(counts[::-1])[::-1]
            fits = np.nonzero(above <= max(1, in_pool[0] // 10))[0]
            least = min(fits[0] if len(fits) else BINS - 1, np.max(np.nonzero(counts)[0], initial=0))
            handovers[teacher].append((models[teacher], max(least * BIN, np.log(sure / (1 - sure)))))
        models = [Logistic(*scale) for scale in scales]
        for _ in range(steps):

            def handed_sums(*seen: np.ndarray, models=models, handovers=handovers) -> np.ndarray:
                found = []
                for pupil in (0, 1):
                    labels = handed_labels(seen[1 - pupil], handovers[1 - pupil])
                    picked = labels != 0
                    found += [[picked.sum()], models[pupil].sums(seen[pupil][picked], labels[picked] > 0).ravel()]
                return np.concatenate(found)

            sums, at = pool(handed_sums), 0
            for model, x in zip(models, own, strict=True):
                size = len(model.weights) * (len(model.weights) + 1)
                share = min(1.0, len(answers) / max(1.0, sums[at]))
                model.step(model.sums(x, answers) + share * sums[at + 1 : at + 1 + size].reshape(len(model.weights), -1))
                at += 1 + size
    both = np.column_stack([model.logit(view[judges]) for model, view in zip(models, labelled, strict=True)])
    return models[0], models[1], Logistic(both.mean(0), both.std(0) + 1e-3).fit(both, good[judges].astype("f8"))


def unpacked(batch: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(batch[name]), dtype="f4").reshape(len(batch), -1) for name in ("text", "page")]


def sum_over(pool: DataFrame, function: Callable[..., np.ndarray]) -> np.ndarray:
    """Sum of ``function(text view, page view)`` over the batches of ``pool``; tasks add up most of it."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(function(*unpacked(batch)) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"total": [total.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(row) for batch in batches for row in batch["total"])
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"total": [total.tobytes()]})

    tasks = 4 * pool.sparkSession.sparkContext.defaultParallelism
    parts = pool.coalesce(tasks).mapInPandas(part, "total binary").repartition(math.isqrt(tasks)).mapInPandas(add, "total binary")
    return sum((np.frombuffer(row.total) for row in parts.collect()), np.zeros(1))


def quality_scores(documents: DataFrame, labels: DataFrame, most_labelled: int = 8_000) -> Column:
    """A column for ``documents``: struct of ``score`` (probability of good quality), ``text_score`` and ``page_score``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  The classifiers are fitted
    on at most ``most_labelled`` labelled documents, chosen by a hash of the id,
    and on all unlabelled ones.  Null texts count as empty, null languages and
    sources as names of their own.  Unless the labels hold both qualities, every
    document scores 1.
    """
    share_code(documents.sparkSession)
    known = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))

    def see(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, page = views(batch)
            yield batch[["doc_id"]].assign(text=[v.tobytes() for v in text], page=[v.tobytes() for v in page])

    fields = ["text", "lang", "source"]
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def viewed(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", *fields).mapInPandas(see, f"doc_id {id_type}, text binary, page binary")

    # rows without an id have no label, and would all meet in one task of the join
    without_id = viewed(documents.filter("doc_id is null")).withColumn("quality", F.lit(None).cast("double"))
    everything = stored(viewed(documents.filter("doc_id is not null")).join(known, "doc_id", "left").unionAll(without_id), "document-views")
    chosen = everything.filter("quality is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    sample = everything.filter("quality is not null").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    if sample["quality"].gt(0).nunique() < 2:
        return F.struct(*[F.lit(1.0).alias(name) for name in ("score", "text_score", "page_score")])
    # rows are ordered by a hash, so that every fourth is a fair part of them
    sample = sample.iloc[np.argsort([crc32(str(i).encode()) for i in sample["doc_id"]], kind="stable")]
    pool = everything.filter("quality is null").select("text", "page")
    models = co_train(tuple(unpacked(sample)), sample["quality"].to_numpy() > 0, lambda function: sum_over(pool, function))

    @F.pandas_udf("score double, text_score double, page_score double")
    def score(text: pd.Series, lang: pd.Series, source: pd.Series) -> pd.DataFrame:
        if not len(text):
            return pd.DataFrame({"score": [], "text_score": [], "page_score": []}, dtype="f8")
        seen = views(pd.DataFrame({"text": text, "lang": lang, "source": source}))
        logits = np.column_stack([model.logit(view) for model, view in zip(models, seen, strict=False)])
        return pd.DataFrame({"score": probability(models[2].logit(logits)), "text_score": probability(logits[:, 0]), "page_score": probability(logits[:, 1])})

    return score(*fields)


def quality_query(spark: SparkSession, tables_dir: str, least: float = 0.5) -> DataFrame:
    """Quality score of each document, and whether it reaches ``least``."""
    documents = read_table(spark, tables_dir, "documents")
    scored = documents.select("doc_id", quality_scores(documents, read_table(spark, tables_dir, "labels")).alias("quality"))
    return scored.select("doc_id", "quality.*").withColumn("kept", F.col("score") >= least)
