"""Table profiles: columns, row count and stored size per table.

Each table is scanned once: rows are counted per file together with the
file's size from the ``_metadata`` column, then summed, so every file's bytes
count once however many rows it holds.  Profiles of several tables are
combined with ``unionByName``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.files import read_table

PROJECT_TABLES = ("shop_events", "tracks_raw", "city_events", "call_rows", "call_files", "loaded_counts")


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, ``columns`` (in table order), ``row_count`` and ``size_bytes``.

    ``df`` must be a file scan, whose ``_metadata`` column gives each file's size.
    """
    per_file = df.select("_metadata.file_path", "_metadata.file_size").groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("file_size").alias("bytes")
    )
    columns = F.array(*[F.lit(c) for c in df.columns]).cast("array<string>")
    return per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("size_bytes"),
    ).select(F.lit(name).alias("table_name"), columns.alias("columns"), "row_count", "size_bytes")


def profile_tables(spark: SparkSession, tables_dir: str, names: Sequence[str] = PROJECT_TABLES) -> DataFrame:
    """Profiles of the named Parquet tables of ``tables_dir``, one row each."""
    out = None
    for name in names:
        one = profile_table(read_table(spark, tables_dir, name), name)
        out = one if out is None else out.unionByName(one)
    return out


def profile_catalog(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Profiles of the file-based tables of a catalog database (the current one by default)."""
    tables = spark.catalog.listTables(database)
    out = None
    for t in tables:
        if t.tableType == "VIEW" or t.isTemporary:
            continue
        full = f"{t.namespace[0]}.{t.name}" if t.namespace else t.name
        one = profile_table(spark.table(full), t.name)
        out = one if out is None else out.unionByName(one)
    if out is None:
        return spark.createDataFrame([], "table_name string, columns array<string>, row_count long, size_bytes long")
    return out


def profile_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, row count and stored bytes per table."""
    return profile_tables(spark, tables_dir)
