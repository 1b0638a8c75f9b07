"""Writers that replace whole tables or only some of their partitions.

Partition replacement uses path writes with ``partitionOverwriteMode`` set on
the writer: new files are staged and moved into place when the job commits,
so a failed job leaves the old partitions, and partitions that receive no
rows are left alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.session import cut_lineage


def write_table(
    df: DataFrame, name: str, mode: str = "overwrite", partition_by: Sequence[str] = (), fmt: str = "parquet", path: str | None = None
) -> None:
    """Save ``df`` as catalog table ``name`` (``db.table`` creates the database if missing), at ``path`` or where the catalog puts it."""
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Folder that holds the files of catalog table ``name``."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet", **options: str) -> None:
    """Replace only the partitions of ``path`` that occur in ``df``; the others survive.

    Rerunning with the same rows leaves the same table.  A partition value of
    NULL goes to Spark's default partition folder and is replaced the same way.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*by)
        .format(fmt)
        .save(path)
    )


def overwrite_table_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of catalog table ``table`` that occur in ``df``.

    ``insertInto`` honours dynamic partition overwrite only as a session
    setting (given as a writer option it replaces the whole table), so the
    setting is switched on for this write and restored afterwards.  Columns
    are matched by position, as ``insertInto`` does: order ``df`` like the
    table, partition columns last.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(key, previous)


def one_task_per_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Shuffle ``df`` so each value of ``by`` lands in one task (one file per partition folder).

    Meant for small per-partition results such as daily aggregates.  The
    partition count is given explicitly (the session's shuffle partitions) so
    adaptive execution does not merge everything into one writing task.
    """
    return df.repartition(shuffle_partitions(df.sparkSession), *by)


def shuffle_partitions(spark: SparkSession, default: int = 200) -> int:
    """The session's shuffle partition count, or ``default`` when it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", str(default))
    return int(value) if str(value).isdigit() else default


GIB = 1024 * 1024 * 1024


def estimated_row_bytes(df: DataFrame) -> int:
    """A generous in-memory width of one row: 64 bytes per string or binary column, 8 per other."""
    return 16 + sum(64 if f.dataType.typeName() in ("string", "binary") else 8 for f in df.schema.fields)


def spread_partitions(
    df: DataFrame,
    by: Sequence[str],
    min_files: int = 1,
    max_file_bytes: int = GIB,
    row_bytes: int | None = None,
) -> DataFrame:
    """Shuffle ``df`` so each value of ``by`` is written in bounded files by several tasks if needed.

    Every partition folder gets ``min_files`` files, or as many more as keep
    a file under ``max_file_bytes``.  Each file is a task of its own: rows go
    to one of their folder's files by a hash of their values, and a folder's
    files are numbered from its own first task on.  Fewer files appear only
    where a folder has hardly more rows than files.  The file counts come from
    one counting pass and are broadcast (one row per output folder).
    """
    width = row_bytes or estimated_row_bytes(df)
    parts = [f"_part_{i}" for i in range(len(by))]
    # hashed shares vary, so files are planned a little under the limit
    needed = F.ceil(F.col("_rows") * width / F.lit(0.8 * max_file_bytes))
    slots = df.groupBy(*[F.col(c).alias(part) for c, part in zip(by, parts, strict=True)]).agg(F.count("*").alias("_rows"))
    slots = cut_lineage(slots.withColumn("_slots", F.greatest(F.lit(min_files), needed).cast("int")))
    before = F.sum("_slots").over(Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1))
    slots = slots.withColumn("_first", F.coalesce(before, F.lit(0))).drop("_rows")
    total = slots.agg(F.sum("_slots")).first()[0] or 1
    same = [F.col(c).eqNullSafe(F.col(part)) for c, part in zip(by, parts, strict=True)]
    joined = df.join(F.broadcast(slots), reduce(Column.__and__, same))
    task = F.col("_first") + F.pmod(F.xxhash64(*df.columns), F.col("_slots"))
    return joined.withColumn("_task", task.cast("int")).repartitionById(int(total), "_task").select(*df.columns)


def write_partitioned_csv(df: DataFrame, root: str, by: Sequence[str]) -> None:
    """Headered CSV under ``<root>/<k>=<v>/...`` per partition, replacing only the slices in ``df``."""
    overwrite_partitions(df, root, by, fmt="csv", header="true")


def empty_slices(
    spark: SparkSession,
    root: str,
    by: Sequence[str],
    slices: Iterable[Sequence[object]],
    schema: StructType | str,
) -> None:
    """Make each listed partition of the Parquet table ``root`` empty.

    Dynamic partition overwrite cannot clear a partition that receives no
    rows, so each slice folder is overwritten with an empty frame.  Meant for
    the few slices whose source delivered a file without data lines.  A
    slice that was never stored is empty already and starts no job.
    """
    empty = spark.createDataFrame([], schema)

    def clear(values: Sequence[object]) -> None:
        suffix = "/".join(f"{k}={_partition_text(v)}" for k, v in zip(by, values, strict=True))
        folder = f"{root.rstrip('/')}/{suffix}"
        if path_exists(spark, folder):
            empty.write.mode("overwrite").parquet(folder)

    # Each slice is a small independent write; run them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(clear, list(slices)))


def _partition_text(value: object) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
