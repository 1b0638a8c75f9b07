"""Tables that operators read, and keep between their steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from daybook.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared checkpoint folder and read it back.

    The copy survives the loss of executors, keeps columns prunable and tells
    the planner the real size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
