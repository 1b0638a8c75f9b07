"""JDBC sinks: appends that add every row once, and replacement of ``(date, region)`` slices.

Spark's JDBC writer commits each task's rows separately, so a write that
fails part-way leaves some rows behind, and a task that runs twice adds its
rows twice.  Loads therefore never write to their target directly:

1. create the target table if it is missing;
2. number the new rows and write them to a fresh staging table (parallel, per task);
3. in one transaction on a driver-side connection: for a replacement ``DELETE``
   every listed slice, for a named append record the load; ``INSERT`` each
   numbered row of the staging table once; ``COMMIT`` (``ROLLBACK`` on any error);
4. drop the staging table.

Slice values are passed as bound parameters, never pasted into statements.
The slices come from the file listing, not from the rows, so a header-only
file empties its slice while slices without a file stay as they were.  A
failure at any step leaves the target as it was.

The transaction runs through ``java.sql.DriverManager`` in the driver JVM
(the JDBC driver must be on the driver's class path); Spark Connect sessions
have no such gateway.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import cut_lineage

# Column types of the per-user count tables, as the database should declare them.
COUNT_TABLE_TYPES = {"date": "DATE", "region": "VARCHAR(16)", "user_id": "INT", "count": "INT"}
#: Column of a staging table that tells its rows apart.
ROW_NUMBER = "staged_row"
#: Column of the table of finished loads.
LOAD_NAME = "load_name"


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def create_table_sql(table: str, column_types: Mapping[str, str]) -> str:
    """``CREATE TABLE`` with quoted column names and the given types."""
    cols = ", ".join(f"{_quote(c)} {t}" for c, t in column_types.items())
    return f"CREATE TABLE {table} ({cols})"


class StagedLoad:
    """The statements that move staged rows into ``target``, run on any JDBC ``Connection``-like object.

    Kept apart from Spark so the transactions can be exercised with a
    stand-in connection.  ``bind(statement, index, value)`` sets one parameter,
    so callers can map Python values to the driver's types.
    """

    def __init__(self, target: str, staging: str, columns: Sequence[str]) -> None:
        self.target, self.staging, self.columns = target, staging, list(columns)
        self.loads = f"{target}_loads"

    def insert_sql(self) -> str:
        """Each numbered row once, however often the task that wrote it ran."""
        cols = ", ".join(_quote(c) for c in self.columns)
        distinct = f"SELECT DISTINCT {_quote(ROW_NUMBER)}, {cols} FROM {self.staging}"
        return f"INSERT INTO {self.target} ({cols}) SELECT {cols} FROM ({distinct}) staged"

    def delete_sql(self, slice_columns: Sequence[str]) -> str:
        cond = " AND ".join(f"{_quote(c)} = ?" for c in slice_columns)
        return f"DELETE FROM {self.target} WHERE {cond}"

    def replace(self, conn, slice_columns: Sequence[str], slices: Sequence[Sequence[object]], bind) -> None:
        """Delete every slice, insert the staged rows and commit; roll back on error."""
        with transaction(conn):
            if slices:
                delete = conn.prepareStatement(self.delete_sql(slice_columns))
                for values in slices:
                    for i, v in enumerate(values, start=1):
                        bind(delete, i, v)
                    delete.addBatch()
                delete.executeBatch()
                delete.close()
            self._insert(conn)

    def append(self, conn, load: str, bind) -> None:
        """Record ``load`` and insert the staged rows, both or neither.

        The record is a primary key, so of two runs of a load that overlap, the second fails.
        """
        with transaction(conn):
            record = conn.prepareStatement(f"INSERT INTO {self.loads} ({_quote(LOAD_NAME)}) VALUES (?)")
            bind(record, 1, load)
            record.executeUpdate()
            record.close()
            self._insert(conn)

    def is_done(self, conn, load: str, bind) -> bool:
        """Whether ``load`` was appended before."""
        query = conn.prepareStatement(f"SELECT 1 FROM {self.loads} WHERE {_quote(LOAD_NAME)} = ?")
        bind(query, 1, load)
        found = bool(query.executeQuery().next())
        query.close()
        return found

    def _insert(self, conn) -> None:
        insert = conn.prepareStatement(self.insert_sql())
        insert.executeUpdate()
        insert.close()


@contextmanager
def transaction(conn) -> Iterator[None]:
    """Commit at the end, or roll back if anything fails."""
    conn.setAutoCommit(False)
    try:
        yield
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.setAutoCommit(True)


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a number that stays the same when a task runs again.

    The rows are stored first: a stored file is read in the same order each time.
    """
    return cut_lineage(rows).withColumn(ROW_NUMBER, F.monotonically_increasing_id())


def write_rows(rows: DataFrame, url: str, table: str, properties: Mapping[str, str], column_types: Mapping[str, str]) -> None:
    """Write ``rows`` to a new table with Spark's parallel writer; a task that runs twice leaves its rows twice."""
    types = ", ".join(f"{c} {t}" for c, t in column_types.items())
    rows.write.format("jdbc").options(**properties, url=url, dbtable=table, createTableColumnTypes=types).mode("overwrite").save()


@contextmanager
def staged(rows: DataFrame, conn, url: str, table: str, properties: Mapping[str, str], column_types: Mapping[str, str]) -> Iterator[StagedLoad]:
    """Write ``rows`` to a staging table that exists only inside the block."""
    load = StagedLoad(table, f"{table}_staging_{uuid.uuid4().hex[:12]}", list(column_types))
    try:
        write_rows(numbered(rows.select(*column_types)), url, load.staging, properties, {**column_types, ROW_NUMBER: "BIGINT"})
        yield load
    finally:
        if table_exists(conn, load.staging):
            execute(conn, f"DROP TABLE {load.staging}")


def execute(conn, sql: str) -> None:
    statement = conn.createStatement()
    statement.executeUpdate(sql)
    statement.close()


def append_jdbc(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    load: str,
    properties: Mapping[str, str] | None = None,
    column_types: Mapping[str, str] = COUNT_TABLE_TYPES,
) -> bool:
    """Append ``rows`` to ``table`` unless a load named ``load`` did so before; returns whether it added them.

    Finished loads are kept in ``<table>_loads``; both tables are created if missing.
    """
    properties = dict(properties or {})
    conn = _connection(spark, url, properties)
    try:
        for name, types in ((table, column_types), (f"{table}_loads", {LOAD_NAME: "VARCHAR(255) PRIMARY KEY"})):
            if not table_exists(conn, name):
                execute(conn, create_table_sql(name, types))
        bind = _jdbc_bind(spark)
        if StagedLoad(table, "", list(column_types)).is_done(conn, load, bind):
            return False
        with staged(rows, conn, url, table, properties, column_types) as staging:
            staging.append(conn, load, bind)
        return True
    finally:
        conn.close()


def _connection(spark: SparkSession, url: str, properties: Mapping[str, str]):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def _jdbc_bind(spark: SparkSession):
    jvm = spark.sparkContext._jvm

    def bind(statement, index: int, value: object) -> None:
        if value is None:
            statement.setObject(index, None)
        elif hasattr(value, "isoformat") and not isinstance(value, str):
            statement.setDate(index, jvm.java.sql.Date.valueOf(value.isoformat()))
        elif isinstance(value, int):
            statement.setLong(index, value)
        else:
            statement.setString(index, str(value))

    return bind


def table_exists(conn, table: str) -> bool:
    """Whether the database behind ``conn`` has ``table``, which may be ``schema.table``, in any case."""
    schema, _, name = table.rpartition(".")
    for change in (str, str.upper, str.lower):
        found = conn.getMetaData().getTables(None, change(schema) if schema else None, change(name), None)
        exists = bool(found.next())
        found.close()
        if exists:
            return True
    return False


def rows_of_slices(rows: DataFrame, slices: DataFrame, slice_columns: Sequence[str]) -> DataFrame:
    """The rows whose slice is listed in ``slices``."""
    wanted = slices.select(*[F.col(c).alias(f"_{c}") for c in slice_columns]).distinct()
    return rows.join(wanted, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in slice_columns], "left_semi")


def replace_jdbc_slices(
    spark: SparkSession,
    rows: DataFrame,
    slices: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    column_types: Mapping[str, str] = COUNT_TABLE_TYPES,
    slice_columns: Sequence[str] = ("date", "region"),
) -> None:
    """Replace each slice of ``slices`` in ``table`` by the matching ``rows``, atomically.

    ``rows`` must hold the columns of ``column_types``; ``count`` is checked
    against the INT range before anything is written.  The slice list (one
    row per delivered file) is the only data brought to the driver.  Rows of
    other slices are left out; ``table`` may be qualified by a schema.
    """
    properties = dict(properties or {})
    if "count" in column_types:
        c = F.col("count")
        rows = rows.withColumn(
            "count",
            F.when(c > 2147483647, F.raise_error(F.lit("count exceeds the INT range"))).otherwise(c).cast("int"),
        )
    rows = rows_of_slices(rows, slices, slice_columns)
    conn = _connection(spark, url, properties)
    try:
        if not table_exists(conn, table):
            execute(conn, create_table_sql(table, column_types))
        with staged(rows, conn, url, table, properties, column_types) as staging:
            wanted = [tuple(r) for r in slices.select(*slice_columns).distinct().collect()]
            staging.replace(conn, slice_columns, wanted, _jdbc_bind(spark))
    finally:
        conn.close()
