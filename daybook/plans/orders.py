"""The order database in the lake: copies of its tables, and one wide table of all order lines.

``copy_tables`` takes the tables from anywhere: a folder of files, or a database::

    lake = copy_tables(lambda name: spark.read.jdbc(url, name, properties=login), "/lake/orders")
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import table_path
from daybook.sources.files import read_table

SOURCE_TABLES = ("lineitem", "orders", "customer", "part", "supplier", "nation", "region")


def copy_tables(read: Callable[[str], DataFrame], root: str) -> dict[str, DataFrame]:
    """Save each source table unchanged as ``<root>/<name>`` and return the copies by name."""
    copies = {}
    for name in SOURCE_TABLES:
        rows = read(name)
        rows.write.mode("overwrite").parquet(f"{root}/{name}")
        copies[name] = rows.sparkSession.read.schema(rows.schema).parquet(f"{root}/{name}")
    return copies


def wide_order_lines(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each order line with its order, customer, part and supplier, and the nations and regions of the last two.

    Every line stays, repeated ones too; what it lacks is NULL.  NULL keys
    match nothing.  Nations and regions are joined to the customers and
    suppliers first, so the lines meet four tables instead of eight.
    """
    places = (
        tables["nation"].join(tables["region"], F.col("n_regionkey") == F.col("r_regionkey"), "left").select("n_nationkey", "n_name", "r_name")
    )

    def placed(name: str, key: str, kind: str) -> DataFrame:
        joined = tables[name].join(places, F.col(key) == F.col("n_nationkey"), "left").drop("n_nationkey", key)
        return joined.withColumnsRenamed({"n_name": f"{kind}_nation", "r_name": f"{kind}_region"})

    orders = tables["orders"].join(placed("customer", "c_nationkey", "customer"), F.col("o_custkey") == F.col("c_custkey"), "left")
    return (
        tables["lineitem"]
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(tables["part"], F.col("l_partkey") == F.col("p_partkey"), "left")
        .join(placed("supplier", "s_nationkey", "supplier"), F.col("l_suppkey") == F.col("s_suppkey"), "left")
        .select(*WIDE_COLUMNS)
    )


WIDE_COLUMNS = """
l_orderkey l_linenumber l_partkey l_suppkey l_quantity l_extendedprice l_discount l_tax l_returnflag l_linestatus l_shipdate
o_custkey o_orderstatus o_totalprice o_orderdate o_orderpriority c_name c_acctbal c_mktsegment customer_nation customer_region
p_name p_brand p_type p_size p_retailprice s_name s_acctbal supplier_nation supplier_region
""".split()


def save_extract(wide: DataFrame, condition: str | Column, target: str) -> DataFrame:
    """Save the wide rows that meet ``condition`` as a table of their own."""
    wide.where(condition).write.mode("overwrite").parquet(target)
    return wide.sparkSession.read.schema(wide.schema).parquet(target)


def wide_order_lines_job(
    spark: SparkSession, tables_dir: str, condition: str = "l_returnflag = 'R'", target: str | None = None
) -> DataFrame:
    """Copy the order tables, save the wide table and an extract of it (by default the returned lines).

    They are saved under ``target`` as ``<table>``, ``wide_order_lines`` and ``extract``.
    """
    target = target or table_path(spark, tables_dir, "order_lake")
    wide = wide_order_lines(copy_tables(lambda name: read_table(spark, tables_dir, name), target))
    wide = save_extract(wide, F.lit(True), f"{target}/wide_order_lines")
    save_extract(wide, condition, f"{target}/extract")
    return wide


WIDE_ORDER_LINES_SQL = """
SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_linestatus,
       l_shipdate, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority, c_name, c_acctbal, c_mktsegment,
       cn.n_name AS customer_nation, cr.r_name AS customer_region, p_name, p_brand, p_type, p_size, p_retailprice, s_name, s_acctbal,
       sn.n_name AS supplier_nation, sr.r_name AS supplier_region
FROM lineitem LEFT JOIN orders ON o_orderkey = l_orderkey LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN part ON p_partkey = l_partkey LEFT JOIN supplier ON s_suppkey = l_suppkey
LEFT JOIN nation cn ON cn.n_nationkey = c_nationkey LEFT JOIN region cr ON cr.r_regionkey = cn.n_regionkey
LEFT JOIN nation sn ON sn.n_nationkey = s_nationkey LEFT JOIN region sr ON sr.r_regionkey = sn.n_regionkey
"""
