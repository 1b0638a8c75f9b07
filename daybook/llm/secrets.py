"""Finding credentials in text and telling live ones from copied examples.

Patterns give candidate spans.  How many repositories and owners hold the same
value, and in how many different texts of the whole corpus it stands, separates
documentation examples that everyone quotes from credentials that leaked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.storage import read_table, stored

#: Kind, pattern, group that must be long enough, its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long mixed strings; they count as secrets only when few have them.
OPAQUE = ("opaque", r"[A-Za-z0-9_-]{24,}", 0, 24)
OPAQUE_NEEDS = ("[a-z]", "[A-Z]", "[0-9]")

SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def find_spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of ``pattern``, leftmost first, whose ``group`` has ``least`` characters.

    Offsets are code points.  The text between the matches comes from a split
    at the same pattern, so the lengths add up to the offsets.
    """
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, regex, F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            part["value"].alias("value"),
        )
        more = F.when(F.length(part["value"]) >= least, F.array(span)).otherwise(F.array().cast(SPAN))
        return F.struct(end.alias("at"), F.concat(seen["spans"], more).cast(SPAN).alias("spans"))

    found = F.aggregate(parts, empty, step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPAN))


def span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def scan_secrets(
    documents: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = 2, most_repositories: int = 2,
    count_copies: bool = False,
) -> DataFrame:
    """Spans of each document, with those that look live.

    Adds to ``doc_id`` and ``text_key`` (the text's MD5): ``base_spans`` (the fixed patterns), ``spans`` (those and
    opaque strings that look live) and ``live_spans`` (all that look live),
    arrays sorted by start.  A value is a common example, and not live, if more
    than ``most_owners`` owners and more than ``most_repositories`` repositories
    hold it, in more than ``most_repositories`` different texts.  A span's value is hashed before it is counted or stored.

    Every row counts for its owner and repository.  Copying a text does not make
    its secrets common, as that adds no different text; with ``count_copies``
    the number of texts does not matter.  Null texts count as empty.  A null owner or repository counts
    as one of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[find_spans(text, i, *p) for i, p in enumerate(PATTERNS)])
    opaque = F.filter(
        find_spans(text, len(PATTERNS), *OPAQUE),
        lambda s: s.value.rlike(OPAQUE_NEEDS[0]) & s.value.rlike(OPAQUE_NEEDS[1]) & s.value.rlike(OPAQUE_NEEDS[2]),
    )
    hashed = F.transform(
        "_found", lambda s: F.struct(s.start, s.rank, s.end, s.kind, F.substring(F.sha2(s.value, 256), 1, 32).alias("value"))
    )
    scanned = stored(
        documents.select(
            "doc_id", F.col(repository).cast("string").alias("_repository"), F.col(owner).cast("string").alias("_owner"),
            F.md5(text).alias("text_key"), F.concat(base, opaque).alias("_found"),
        )
        .withColumn("_found", F.array_sort(hashed))
        # rows with the same findings share a key; the others get one each that meets nothing
        .withColumn(
            "_key",
            F.when(F.size("_found") > 0, F.sha1(F.to_json("_found"))).otherwise(F.hex(F.xxhash64("_repository", "_owner"))),
        ),
        "secret-spans",
    )
    found = scanned.filter(F.size("_found") > 0)
    # each step counts what the one before has made distinct, so a value that everyone has meets no single task
    held = found.select("text_key", "_owner", "_repository", F.explode(F.array_distinct("_found.value")).alias("value"))
    owners = (
        held.select("value", "_owner", "_repository")
        .distinct()
        .groupBy("value", "_owner")
        .agg(F.count("*").alias("_repositories"))
        .groupBy("value")
        .agg(F.count("*").alias("owners"), F.sum("_repositories").alias("repositories"))
    )
    if not count_copies:
        texts = held.select("value", "text_key").distinct().groupBy("value").agg(F.count("*").alias("texts"))
        owners = owners.join(texts, "value")
    owners = stored(owners, "secret-owners")
    rare = (F.col("owners") <= most_owners) | (F.col("repositories") <= most_repositories)
    if not count_copies:
        rare = rare | (F.col("texts") <= most_repositories)
    judged = (
        found.select("_key", "_found").dropDuplicates(["_key"])
        .select("_key", F.explode("_found").alias("_span"))
        .withColumn("value", F.col("_span.value"))
        .join(owners, "value")
        .groupBy("_key")
        .agg(
            F.array_sort(F.collect_list(F.when(rare, F.col("_span")))).alias("live_spans"),
            F.max("repositories").alias("most_repositories"),
        )
    )
    none = F.array().cast(scanned.schema["_found"].dataType)
    return (
        scanned.join(judged.withColumnRenamed("_key", "_judged"), F.col("_key") == F.col("_judged"), "left")
        .withColumn("live_spans", F.coalesce("live_spans", none))
        .withColumn("base_spans", F.filter("_found", lambda s: s.rank < len(PATTERNS)))
        .withColumn("spans", F.array_sort(F.concat("base_spans", F.filter("live_spans", lambda s: s.rank >= len(PATTERNS)))))
        .select("doc_id", "text_key", "base_spans", "spans", "live_spans", F.coalesce("most_repositories", F.lit(0)).alias("most_repositories"))
    )


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans count as one."""
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(seen: Column, span: Column) -> Column:
        between = F.substring(text, seen["at"] + 1, span["start"] - seen["at"])
        joined = F.when(span["start"] >= seen["at"], F.concat(seen["done"], between, F.lit(mark))).otherwise(seen["done"])
        return F.struct(F.greatest(seen["at"], span["end"]).alias("at"), joined.alias("done"))

    def rest(seen: Column) -> Column:
        return F.concat(seen["done"], F.substring(text, seen["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), empty, step, rest)).otherwise(text)


def redact_live_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """The documents with their live-looking secrets replaced by a mark; other texts are untouched.

    Meant for documents whose copies are gone: each row that holds a value counts.
    """
    found = scan_secrets(documents, repository, owner, count_copies=True)
    live = found.filter(F.size("live_spans") > 0).select(F.col("text_key").alias("live_key"), "live_spans").dropDuplicates(["live_key"])
    possible = F.lit(False)
    for _, pattern, *_ in (*PATTERNS, OPAQUE):
        possible = possible | F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    # whole rows in one column, so that no name of theirs can clash; only texts with a match are joined
    marked = documents.select(F.struct("*").alias("document"), possible.alias("possible"))
    redacted = (
        marked.filter("possible").withColumn("key", F.md5("document.text")).join(stored(live, "live-secrets"), F.col("key") == F.col("live_key"), "left")
        .withColumn("document", F.col("document").withField("text", redact(F.col("document.text"), F.col("live_spans"))))
    )
    return marked.filter("not possible").select("document.*").unionAll(redacted.select("document.*"))


def secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the base spans, all spans."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind, *_ in PATTERNS], F.sha2(span_list(F.col("base_spans")), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"), F.size("live_spans").cast("long").alias("n_live"), "most_repositories",
    )
