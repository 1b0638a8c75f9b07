"""Database loads through a stand-in for a JDBC connection that runs their statements in memory."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from daybook import schemas
from daybook.sources import jdbc

D1, D2 = dt.date(2023, 3, 1), dt.date(2023, 3, 2)


class Statement:
    def __init__(self, connection, sql=None):
        self.connection, self.sql, self.values, self.batch = connection, sql, {}, []

    def addBatch(self):
        self.batch.append([self.values[i] for i in sorted(self.values)])

    def executeBatch(self):
        for values in self.batch:
            self.connection.run(self.sql, values)

    def executeUpdate(self, sql=None):
        self.connection.run(sql or self.sql, [self.values[i] for i in sorted(self.values)])

    def executeQuery(self):
        found = self.connection.run(self.sql, [self.values[i] for i in sorted(self.values)]).fetchall()
        return Results(found)

    def close(self):
        pass


class Results:
    def __init__(self, rows):
        self.rows = iter(rows)

    def next(self):
        return next(self.rows, None) is not None

    def close(self):
        pass


class Connection:
    """The part of ``java.sql.Connection`` that loads use; ``fail_at`` makes matching statements fail."""

    def __init__(self):
        self.database, self.fail_at = duckdb.connect(), None

    def run(self, sql, values=()):
        if self.fail_at and sql.startswith(self.fail_at):
            raise RuntimeError("made-up failure")
        return self.database.execute(sql, values)

    def prepareStatement(self, sql):
        return Statement(self, sql)

    def createStatement(self):
        return Statement(self)

    def setAutoCommit(self, on):
        if not on:
            self.database.execute("BEGIN")

    def commit(self):
        self.database.execute("COMMIT")

    def rollback(self):
        self.database.execute("ROLLBACK")

    def getMetaData(self):
        return self

    def getTables(self, catalog, schema, name, kinds):
        return Results(self.database.execute("SELECT 1 FROM duckdb_tables() WHERE table_name = ?", [name]).fetchall())

    def close(self):
        pass

    def rows(self, table="counts"):
        return sorted(self.database.execute(f'SELECT "date", region, user_id, "count" FROM {table}').fetchall(), key=repr)


@pytest.fixture
def connection(monkeypatch):
    connection = Connection()

    def write_twice(rows, url, table, properties, column_types):
        # as when every task commits its rows, is lost before it says so, and runs again
        found = rows.toPandas()
        connection.database.register("found", found)
        connection.database.execute(jdbc.create_table_sql(table, column_types))
        for _ in range(2):
            connection.database.execute(f"INSERT INTO {table} SELECT {', '.join(map(jdbc._quote, column_types))} FROM found")

    monkeypatch.setattr(jdbc, "_connection", lambda *_: connection)
    monkeypatch.setattr(jdbc, "_jdbc_bind", lambda _: lambda statement, i, value: statement.values.__setitem__(i, value))
    monkeypatch.setattr(jdbc, "write_rows", write_twice)
    return connection


def counts(spark, *rows):
    return spark.createDataFrame(rows, schemas.REGION_COUNTS).repartition(3)


def test_repeated_tasks_and_loads_append_each_row_once(spark, connection):
    rows = [(D1, "MSK", 1, 5), (D1, "MSK", 1, 5), (D1, "SPB", None, 2)]
    assert jdbc.append_jdbc(spark, counts(spark, *rows), "", "counts", "first")
    assert connection.rows() == sorted(rows, key=repr)  # equal rows stay two
    assert not jdbc.append_jdbc(spark, counts(spark, *rows), "", "counts", "first")
    assert jdbc.append_jdbc(spark, counts(spark, rows[0]), "", "counts", "second")
    assert connection.rows() == sorted([*rows, rows[0]], key=repr)


@pytest.mark.parametrize("statement", ["INSERT INTO counts ", "INSERT INTO counts_loads"])
def test_a_failed_append_can_be_repeated(spark, connection, statement):
    connection.fail_at = statement
    with pytest.raises(RuntimeError):
        jdbc.append_jdbc(spark, counts(spark, (D1, "MSK", 1, 5)), "", "counts", "first")
    assert connection.rows() == []
    connection.fail_at = None
    assert jdbc.append_jdbc(spark, counts(spark, (D1, "MSK", 1, 5)), "", "counts", "first")
    assert connection.rows() == [(D1, "MSK", 1, 5)]
    left = connection.database.execute("SELECT table_name FROM duckdb_tables() ORDER BY 1").fetchall()
    assert left == [("counts",), ("counts_loads",)]


def test_slices_are_replaced_together_or_not_at_all(spark, connection):
    # the last region is made up to look like an attempt at injection: it must stay a bound value
    odd = "X'; DROP"
    prior = [(D1, "MSK", 1, 9), (D1, "SPB", 1, 9), (D2, "MSK", 1, 9), (D1, odd, 1, 9)]
    jdbc.append_jdbc(spark, counts(spark, *prior), "", "counts", "first")
    slices = spark.createDataFrame([(D1, "MSK"), (D1, "SPB"), (D1, odd)], "date date, region string")
    new = counts(spark, (D1, "MSK", 2, 1), (D1, "MSK", 2, 1), (D2, "MSK", 7, 7))
    connection.fail_at = "INSERT INTO counts "
    with pytest.raises(RuntimeError):
        jdbc.replace_jdbc_slices(spark, new, slices, "", "counts")
    assert connection.rows() == sorted(prior, key=repr)
    connection.fail_at = None
    for _ in range(2):
        jdbc.replace_jdbc_slices(spark, new, slices, "", "counts")
        assert connection.rows() == [(D1, "MSK", 2, 1), (D1, "MSK", 2, 1), (D2, "MSK", 1, 9)]
