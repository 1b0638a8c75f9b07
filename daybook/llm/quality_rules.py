"""Quality rules learned as an ordered list of threshold conditions.

Text statistics are computed for every document.  Sequential covering over a
sample of labelled documents grows one conjunction of thresholds after another
that picks out bad documents, prunes it on rows it was not grown from, and
sets it aside with the rows it covers.  The list becomes one Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.storage import read_table, stored

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

#: Rates that rules may test, as expressions over the columns of ``text_statistics``.
FEATURES = {
    "word_length": "word_chars / n_words",
    "symbol_rate": "n_symbols / n_words",
    "mark_rate": "n_marks / n_words",
    "capital_rate": "n_capitals / word_chars",
    "duplicate_line_rate": "n_dup_lines / n_lines",
    "repeat_rate": "n_repeat_words / n_words",
    "distinct_rate": "n_distinct_words / n_words",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


def characters(text: Column, wanted: str) -> Column:
    """How many characters of ``text`` are among ``wanted``."""
    return (F.length(text) - F.length(F.translate(text, wanted, ""))).cast("long")


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add counts over the whole text to each document.

    ``n_words, word_chars, n_symbols, n_marks, n_capitals, n_lines,
    n_dup_lines, n_distinct_words, n_repeat_words``.  Words are runs of
    characters other than ASCII white space.  ``n_repeat_words`` counts words
    inside windows of eight words that occur at least twice in the text,
    windows being compared by a 64-bit hash.  A null text has no words.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(
        F.when(F.size("_hashes") >= WINDOW, F.sequence(F.lit(1), F.size("_hashes") - WINDOW + 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(F.slice("_hashes", i, WINDOW)),
    )
    placed = F.array_sort(F.arrays_zip(F.col("_windows").alias("hash"), F.sequence(F.lit(1), F.size("_windows")).alias("at")))
    repeated = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed)

    def has_equal_neighbour(window: Column, i: Column) -> Column:
        before, after = F.get("_placed", i - 1)["hash"], F.get("_placed", i + 1)["hash"]
        return F.coalesce(window["hash"] == before, F.lit(False)) | F.coalesce(window["hash"] == after, F.lit(False))

    def add_words(seen: Column, at: Column) -> Column:
        new = F.least(F.lit(WINDOW), at - seen["last"])
        return F.struct(at.alias("last"), (seen["words"] + new).alias("words"))

    places = F.array_sort(F.filter("_placed", has_equal_neighbour)["at"])
    covered = F.aggregate(
        places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")), add_words, lambda seen: seen["words"]
    )
    return (
        documents.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
        .withColumn("_lines", lines)
        .withColumn("_hashes", F.transform("_words", lambda word: F.xxhash64(word)))
        .withColumn("_windows", windows)
        .withColumn("_placed", repeated)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
                "n_symbols": characters(text, SYMBOLS),
                "n_marks": characters(text, "!?.,;:"),
                "n_capitals": characters(text, capitals),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_distinct_words": F.size(F.array_distinct("_hashes")).cast("long"),
                "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            }
        )
        .drop("_words", "_lines", "_hashes", "_windows", "_placed")
    )


def with_features(statistics: DataFrame) -> DataFrame:
    """Add the rates of ``FEATURES``; 0 for a document without words."""
    return statistics.withColumns({k: F.when(F.col("n_words") > 0, F.expr(v)).otherwise(F.lit(0.0)) for k, v in FEATURES.items()})


def learn_rules(
    rows: Sequence[tuple[Sequence[float], bool]],
    features: Sequence[str],
    most_rules: int = 8,
    most_conditions: int = 3,
    cuts: int = 24,
    least_precision: float = 0.9,
) -> list[list[Condition]]:
    """Conjunctions that pick out bad rows, best first, by sequential covering.

    ``rows`` are (feature values, bad).  Every third row is kept back to prune
    and to judge a rule; one whose precision there, or on the rows it was grown
    from, stays under ``least_precision`` ends the search.  Sets of rows are
    bit masks.
    """
    everything = (1 << len(rows)) - 1
    bad = sum(1 << i for i, (_, is_bad) in enumerate(rows) if is_bad)
    judges = sum(1 << i for i in range(0, len(rows), 3))
    covers: dict[Condition, int] = {}
    for k, name in enumerate(features):
        values = sorted({values[k] for values, _ in rows})
        for cut in sorted({values[len(values) * c // cuts] for c in range(cuts)} if values else ()):
            above = sum(1 << i for i, (row, _) in enumerate(rows) if row[k] > cut)
            covers[Condition(name, True, cut)] = above
            covers[Condition(name, False, cut)] = everything & ~above

    def covered(rule: list[Condition], among: int) -> int:
        for condition in rule:
            among &= covers[condition]
        return among

    def precision(mask: int) -> float:
        return ((mask & bad).bit_count() + 1) / (mask.bit_count() + 2)

    rules, left = [], everything
    while len(rules) < most_rules and left & bad:
        grow, judge, rule = left & ~judges, left & judges, []
        while len(rule) < most_conditions and precision(grow) < 0.999:
            found = (grow & bad).bit_count()
            # rows gained over chance, so that a condition is both pure and wide
            gain, best = max(
                ((precision(grow & mask) - precision(grow)) * ((grow & mask & bad).bit_count() / max(found, 1)), i)
                for i, mask in enumerate(covers.values())
            )
            if gain <= 0:
                break
            rule.append(list(covers)[best])
            grow &= covers[rule[-1]]
        while len(rule) > 1 and precision(covered(rule[:-1], judge)) >= precision(covered(rule, judge)):
            rule.pop()
        if not rule or min(precision(covered(rule, judge)), precision(covered(rule, left))) < least_precision:
            break
        rules.append(rule)
        left &= ~covered(rule, left)
    return rules


def first_rule(rules: Sequence[Sequence[Condition]]) -> Column:
    """Number (from 1) of the first rule that a row meets, null if it meets none."""
    chosen = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.column()
        chosen = F.when(met, F.lit(number)).otherwise(chosen)
    return chosen


def apply_quality_rules(documents: DataFrame, labels: DataFrame, most_labelled: int = 10_000) -> DataFrame:
    """Statistics and verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 is bad).  Rules are learned from
    at most ``most_labelled`` labelled documents, chosen by a hash of their id;
    everything else covers all rows.  Documents with under 20 words, or more
    than 30% of their words in repeated windows, fail whatever the rules say.

    Result: ``doc_id``, the columns of ``text_statistics``, ``base_failed``,
    ``rule`` (the learned rule that rejects it, null if none) and ``kept``.
    Without labels nothing is learned.  Null ids are judged but never learned from.
    """
    statistics = stored(with_features(text_statistics(documents.select("doc_id", "text")).drop("text")), "text-statistics")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    )
    sample = (
        statistics.filter(~base_failed).join(F.broadcast(chosen), "doc_id")
        .select("doc_id", F.array(*FEATURES).alias("values"), (F.col("quality") == 0).alias("bad"))
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    )
    rules = learn_rules([(row["values"], row["bad"]) for row in sample.collect()], list(FEATURES))
    return (
        statistics.withColumn("base_failed", base_failed)
        .withColumn("rule", first_rule(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def quality_rules_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    judged = apply_quality_rules(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
