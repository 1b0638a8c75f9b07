"""From raw documents to packed training sequences.

Each stage takes ``(spark, documents, tables_dir)`` and returns a DataFrame;
all but the last return the columns of ``documents``, and mixing adds the
training position that packing keeps to.  ``run`` writes each stage's result as
Parquet and gives it to the next one, so a lost executor costs at most the
stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.mixing import curriculum, mixed_documents
from daybook.llm.near_duplicates import drop_near_duplicates
from daybook.llm.packing import pack_documents
from daybook.llm.quality_classifier import quality_scores
from daybook.llm.secrets import redact_live_secrets
from daybook.llm.storage import read_table
from daybook.session import fresh_path, temporary_tables
from daybook.sources.tables import remove_own_path

LEAST_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    quality = quality_scores(documents, read_table(spark, tables_dir, "labels"))
    return documents.withColumn("_quality", quality).filter(F.col("_quality.score") >= LEAST_QUALITY).drop("_quality")


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(documents)


def redact_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials that look live."""
    return redact_live_secrets(documents)


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order."""
    return mixed_documents(documents, curriculum(documents))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048, numbered in training order."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents, file, with_ids=True, position="training_position")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; only the last one's result stays in the scratch folder."""
    documents, before = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        target = fresh_path(spark, name.replace(" ", "-"))
        with temporary_tables(spark):
            result = stage(spark, documents, tables_dir)
            result.write.parquet(target)
        if before:
            remove_own_path(spark, before)
        documents, before = spark.read.schema(result.schema).parquet(target), target
    return documents
