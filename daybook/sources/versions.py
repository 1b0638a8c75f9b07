"""Parquet tables whose slices change all at once.

A load writes its rows to a folder of its own, where no reader looks.  Then it
lists which folder holds each slice of the table, and one rename makes that
list the newest version.  Readers take the newest version, so they see all of a load or
nothing of it, wherever it stops.

Layout of a table::

    rows/_load=<load>/<slice columns>/...   the rows of each load
    versions/<number>/                      slices of a version, with their loads

The rename must be atomic, as on HDFS.  Replaced rows stay on disk for readers of
older versions; ``unused_loads`` names the folders that the newest one does without.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from daybook.sources.tables import one_task_per_partition, path_exists, remove_own_path

LOAD = "_load"
#: Set where a row of a version records that a named load is done; its other columns are null.
NAME = "_name"


class VersionedTable:
    """A table at ``root`` with the columns of ``schema``, replaced by slices of equal ``by`` values."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, by: Sequence[str]) -> None:
        self.spark, self.root, self.by = spark, root.rstrip("/"), list(by)
        self.columns = schema.fieldNames()
        self.slice_schema = StructType([StructField(LOAD, StringType()), StructField(NAME, StringType()), *[schema[c] for c in self.by]])
        self.row_schema = StructType([*schema.fields, StructField(LOAD, StringType())])

    def version(self) -> int:
        """Number of the newest version, 0 before the first load."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        if not path_exists(self.spark, str(folder)):
            return 0
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
        names = [file.getPath().getName() for file in files]
        return max((int(name) for name in names if name.isdecimal()), default=0)

    def slices(self, version: int) -> DataFrame:
        """The slices of a version, each with the load that holds its rows, several where rows were appended."""
        if not version:
            return self.spark.createDataFrame([], self.slice_schema)
        return self.spark.read.schema(self.slice_schema).parquet(f"{self.root}/versions/{version}")

    def read(self) -> DataFrame:
        """The rows of the newest version."""
        version = self.version()
        if not version:
            return self.spark.createDataFrame([], self.row_schema).select(self.columns)
        rows = self.spark.read.schema(self.row_schema).parquet(f"{self.root}/rows")
        live = self.slices(version)
        return rows.join(live, self._same(rows, live, [LOAD, *self.by]), "left_semi").select(self.columns)

    def replace(self, rows: DataFrame, slices: DataFrame) -> None:
        """Make ``rows`` all that the listed ``slices`` hold; a slice without rows becomes empty."""
        self._load(rows, slices, None)

    def append(self, rows: DataFrame, load: str | None = None) -> bool:
        """Add ``rows``.  A ``load`` name that was added once is not added again; returns whether it was added."""
        if load is not None and not self.slices(self.version()).filter(F.col(NAME) == load).isEmpty():
            return False
        self._load(rows, None, load)
        return True

    def unused_loads(self) -> DataFrame:
        """Loads (``_load``) of which the newest version shows no row."""
        stored = self.spark.read.schema(self.row_schema).parquet(f"{self.root}/rows").select(LOAD).distinct()
        return stored.join(self.slices(self.version()).filter(F.col(NAME).isNull()), LOAD, "left_anti")

    def _same(self, left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
        return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])

    def _load(self, rows: DataFrame, replaced: DataFrame | None, name: str | None) -> None:
        version, load = self.version(), uuid.uuid4().hex
        kept = self.slices(version)
        if replaced is not None:
            replaced = replaced.select(self.by).distinct()
            records = kept.filter(F.col(NAME).isNotNull())
            kept = kept.filter(F.col(NAME).isNull())
            kept = kept.join(replaced, self._same(kept, replaced, self.by), "left_anti").unionAll(records)
            rows = rows.join(replaced, self._same(rows, replaced, self.by), "left_semi")
        if name is not None:
            record = self.spark.createDataFrame([(name,)], f"{NAME} string")
            kept = kept.unionByName(record, allowMissingColumns=True)
        folder = f"{self.root}/rows/{LOAD}={load}"
        try:
            one_task_per_partition(rows.select(self.columns), self.by).write.partitionBy(*self.by).parquet(folder)
        except Exception:
            remove_own_path(self.spark, folder)
            raise
        schema = StructType([field for field in self.row_schema if field.name != LOAD])
        written = self.spark.read.schema(schema).parquet(folder).select(F.lit(load).alias(LOAD), *self.by).distinct()
        listed = f"{self.root}/versions/_{load}"
        kept.unionByName(written, allowMissingColumns=True).coalesce(1).write.parquet(listed)
        self.publish(listed, version + 1)

    def publish(self, listed: str, version: int) -> None:
        """Make the slices in folder ``listed`` the next version; fails if another load was faster."""
        context = self.spark.sparkContext
        fs = context._jvm.org.apache.hadoop.fs
        keep_existing = context._gateway.new_array(fs.Options.Rename, 0)
        source = fs.Path(listed)
        files = fs.FileContext.getFileContext(source.toUri(), context._jsc.hadoopConfiguration())
        files.rename(source, fs.Path(f"{self.root}/versions/{version}"), keep_existing)
