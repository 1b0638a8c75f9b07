"""File and table scans.

Reads take an explicit schema by default: inference costs an extra pass over
the data and can change types from one delivery to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.sources.tables import path_exists


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    infer: bool = False,
    **options: str,
) -> DataFrame:
    """Headered CSV (optionally gzipped) with ``"`` as quote and escape character.

    Pass ``schema`` (a ``StructType`` or DDL text); ``infer=True`` instead
    samples the files for types, at the cost of an extra pass.
    """
    reader = spark.read.option("header", True).option("escape", '"').options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Table ``<tables_dir>/<name>.parquet`` or, where only that was delivered, ``<name>.csv``.

    Either is a file or a folder of files; CSV needs the ``schema``.
    """
    path = f"{tables_dir.rstrip('/')}/{name}"
    if schema is not None and not path_exists(spark, f"{path}.parquet") and path_exists(spark, f"{path}.csv"):
        return read_csv(spark, f"{path}.csv", schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}.parquet")


def read_partitioned(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Parquet folder written with ``partitionBy``; partition columns come back from the paths.

    With ``schema`` the partition columns take its types; filters on them
    prune folders before any file is opened.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root)


def query_view(spark: SparkSession, df: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run ``sql`` over ``df`` registered as temporary view ``view``; ``args`` binds ``:name`` markers."""
    df.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or {})


def read_call_lines(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of every ``<root>/<REGION>/<file>.csv`` as text, with the file they came from.

    Columns match the ``call_rows`` table: ``file_path`` relative to ``root``
    (``REGION/yyyy-MM-dd.csv``), ``user_id``, ``call_region`` and
    ``call_time`` as delivered.  One scan for all regions and dates; a drop
    folder without files gives an empty frame instead of an error.
    """
    fields = StructType([f for f in schemas.CALL_ROWS.fields if f.name != "file_path"])
    try:
        lines = read_csv(spark, f"{root.rstrip('/')}/*/*.csv", schema=fields)
        relative = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+/[^/]+)$", 1)
        return lines.select(relative.alias("file_path"), "user_id", "call_region", "call_time")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schemas.CALL_ROWS)


def list_drop_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``<root>/<REGION>/`` with its landing time and size, header-only files included.

    Columns: ``file_path`` relative to ``root``, ``modified_at`` and
    ``length``.  Uses the ``binaryFile`` source without reading contents.
    """
    try:
        files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/*/*")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "file_path string, modified_at timestamp_ntz, length long")
    return files.select(
        F.regexp_extract("path", r"([^/]+/[^/]+)$", 1).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length"),
    )
