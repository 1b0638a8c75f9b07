"""Marketplace click-stream jobs.

Raw rows (``shop_events``) carry the event time as delivered text.  Every job
reads the time from its first 19 characters as ``yyyy-MM-dd HH:mm:ss`` with no
zone; text that is not a valid calendar time gives NULL, never an error.

The jobs come in two layers:

* ``DataFrame -> DataFrame`` functions (``event_types_daily``,
  ``purchase_price_histogram``, ...) that take market events - the raw rows
  with ``event_time`` parsed and ``event_date`` added (see ``to_market_events``).
  They work the same on the ingested, date-partitioned table, where filters
  on ``event_date`` prune whole folders.
* ``*_job(spark, tables_dir)`` functions that read the raw table from a folder
  of Parquet tables, run the job (writing tables where the job is a load) and
  return the result.

Each aggregate is one ``groupBy`` with partial aggregation before the shuffle,
so the product that holds a tenth of all rows costs one partial row per task.
The ``*_SQL`` constants state the same results in plain SQL over the raw
table; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.dates import as_date, as_dates
from daybook.functions.expressions import (
    category_levels,
    exact_sum,
    parse_event_time,
    parts_value,
    sum_parts,
    week_of_month,
)
from daybook.operators.aggregates import duplicate_audit, histogram
from daybook.operators.rows import meet_equal_rows
from daybook.session import table_path
from daybook.sources.files import read_csv, read_partitioned, read_table
from daybook.sources.tables import empty_slices, one_task_per_partition, overwrite_partitions, spread_partitions

RAW_COLUMNS = [f.name for f in schemas.SHOP_EVENTS.fields]

# Shared SQL prelude: the raw rows with the parsed time ``ts``.
PARSED_EVENTS_SQL = """
WITH ev AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(event_time, 1, 19), '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN try_cast(substr(event_time, 1, 19) AS TIMESTAMP) END AS ts
  FROM shop_events
)
"""


def read_shop_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw marketplace rows, read with their explicit schema."""
    return read_table(spark, tables_dir, "shop_events", schemas.SHOP_EVENTS)


def read_shop_events_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """A raw marketplace delivery in CSV (headered, optionally gzipped), with the explicit schema."""
    return read_csv(spark, path, schema=schemas.SHOP_EVENTS)


def to_market_events(raw: DataFrame) -> DataFrame:
    """Raw rows with ``event_time`` parsed to ``timestamp_ntz`` and ``event_date`` added.

    One output row per input row; the other columns are copied unchanged.
    """
    ts = parse_event_time("event_time")
    return raw.select(
        ts.alias("event_time"), *[c for c in RAW_COLUMNS if c != "event_time"]
    ).withColumn("event_date", F.to_date("event_time"))


def _dates_filter(dates: Iterable[dt.date | str] | None) -> Column | None:
    if dates is None:
        return None
    return F.col("event_date").isin(as_dates(dates))


# ---------------------------------------------------------------- ingest


def ingest_market_events(
    raw: DataFrame,
    target: str,
    dates: Iterable[dt.date | str] | None = None,
    files_per_date: int | None = 1,
) -> None:
    """Load raw rows into ``target``, a Parquet table partitioned by ``event_date``.

    Only the ``event_date`` partitions present in the input (or in ``dates``)
    are replaced, so other dates survive and a rerun leaves the same table.
    Rows whose time cannot be read keep a NULL date in the default partition,
    which is replaced the same way when the input holds such rows.

    Every date is written in ``files_per_date`` files, more for a date whose
    files would pass 1 GiB (``spread_partitions``), so a busy date is written
    by many tasks.  ``None`` saves the shuffle for input that comes in date
    order: each scan task then writes a file for every date it reads.
    """
    events = to_market_events(raw)
    dates = None if dates is None else list(dates)
    keep = _dates_filter(dates)
    if keep is not None:
        events = events.where(keep)
    spread = spread_partitions(events, ["event_date"], files_per_date) if files_per_date else events
    overwrite_partitions(spread, target, ["event_date"])
    if dates is not None:
        _clear_missing_dates(events, target, dates, schemas.MARKET_EVENTS)


def _clear_missing_dates(rows: DataFrame, target: str, dates: list, schema) -> None:
    """Empty the requested date partitions that received no rows (a dynamic overwrite skips them)."""
    present = {r[0] for r in rows.select("event_date").distinct().collect()}
    missing = [(d,) for d in as_dates(dates) if d not in present]
    data_schema = StructType([f for f in schema.fields if f.name != "event_date"])
    empty_slices(rows.sparkSession, target, ["event_date"], missing, data_schema)


def read_market_events(spark: SparkSession, target: str) -> DataFrame:
    """The ingested table with its declared types (``event_date`` is a date)."""
    return read_partitioned(spark, target, schemas.MARKET_EVENTS).select(
        *[f.name for f in schemas.MARKET_EVENTS.fields]
    )


def ingest_market_events_job(
    spark: SparkSession,
    tables_dir: str,
    dates: Iterable[dt.date | str] | None = None,
    target: str | None = None,
    files_per_date: int | None = 1,
) -> DataFrame:
    """Ingest the raw table, or some dates of it, then return the ingested table."""
    target = target or table_path(spark, tables_dir, "market_events")
    ingest_market_events(read_shop_events(spark, tables_dir), target, dates, files_per_date)
    return read_market_events(spark, target)


# ---------------------------------------------------------------- daily aggregate


def event_types_daily(events: DataFrame, dates: Iterable[dt.date | str] | None = None) -> DataFrame:
    """Rows and distinct customers per ``(event_date, category_id, event_type)``.

    Rows without a readable time are left out; NULL category or type values
    form their own groups.  ``distinct_customer_count`` ignores NULL users.
    """
    keep = F.col("event_date").isNotNull()
    chosen = _dates_filter(dates)
    if chosen is not None:
        keep = keep & chosen
    return (
        events.where(keep)
        .groupBy("event_date", "category_id", "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("user_id").alias("distinct_customer_count"),
        )
    )


def approx_event_types_daily(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """``event_types_daily`` with distinct customers estimated by HyperLogLog++.

    The per-group state is a fixed-size sketch (4096 registers, about 3 KB, at
    ``rsd=0.02``) instead of a set of user ids, so the cost no longer grows
    with the number of distinct customers.  The error is about 1.6% (so 5% is
    beyond three standard deviations), and below a few thousand distinct
    values the sketch counts by linear counting, which is practically exact
    for small groups.
    """
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "category_id", "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.approx_count_distinct("user_id", rsd).alias("distinct_customer_count"),
        )
    )


def daily_customer_sketches(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per (day, category, type): exact rows and a mergeable HyperLogLog sketch of the customers.

    Store this once per day (partitioned by ``event_date``); distinct
    customers over any set of days then come from merging the stored
    sketches (``event_types_over_days``) without reading a raw row again.
    ``lg_k=14`` keeps each sketch to about 16 KB with about 1% error.
    """
    return (
        events.where(F.col("event_date").isNotNull())
        .groupBy("event_date", "category_id", "event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.hll_sketch_agg("user_id", lg_k).alias("customer_sketch"),
        )
    )


def event_types_over_days(sketches: DataFrame, period: Column) -> DataFrame:
    """Roll daily sketches up to ``period`` (a column of the sketches, e.g. the month).

    Rows per (period, category, type): the summed exact ``event_count`` and
    the distinct customers of the merged sketches.  The merge reads only the
    small sketch table.
    """
    return (
        sketches.groupBy(period.alias("period"), "category_id", "event_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("distinct_customer_count"),
        )
    )


def monthly_event_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct customers per month, category and type, merged from stored daily sketches."""
    target = table_path(spark, tables_dir, "daily_customer_sketches")
    sketches = daily_customer_sketches(to_market_events(read_shop_events(spark, tables_dir)))
    overwrite_partitions(one_task_per_partition(sketches, ["event_date"]), target, ["event_date"])
    stored = spark.read.parquet(target)
    month = F.date_trunc("month", F.col("event_date")).cast("date")
    return event_types_over_days(stored, month).withColumnRenamed("period", "month")


def read_event_types_daily(spark: SparkSession, target: str) -> DataFrame:
    """The stored daily aggregate with its declared types."""
    cols = [f.name for f in schemas.EVENT_TYPES_DAILY.fields]
    return read_partitioned(spark, target, schemas.EVENT_TYPES_DAILY).select(*cols)


def write_event_types_daily(daily: DataFrame, target: str) -> None:
    """Store daily aggregates partitioned by ``event_date``, replacing only the dates present.

    A day's aggregate is small (categories times event types), so each day is
    written by one task into one file.
    """
    overwrite_partitions(one_task_per_partition(daily, ["event_date"]), target, ["event_date"])


def event_types_daily_job(
    spark: SparkSession, tables_dir: str, dates: Iterable[dt.date | str] | None = None, target: str | None = None
) -> DataFrame:
    """Aggregate every date, or some, store the result by day, and return the stored rows."""
    target = target or table_path(spark, tables_dir, "event_types_daily")
    daily = event_types_daily(to_market_events(read_shop_events(spark, tables_dir)), dates)
    write_event_types_daily(daily, target)
    return read_event_types_daily(spark, target)


def approx_event_types_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same daily counts with distinct customers estimated by a fixed-size sketch, for very large months."""
    return approx_event_types_daily(to_market_events(read_shop_events(spark, tables_dir)))


def daily_marketplace_refresh(
    spark: SparkSession,
    raw: DataFrame,
    events_target: str,
    daily_target: str,
    dates: Iterable[dt.date | str] | None = None,
) -> DataFrame:
    """Re-ingest the given dates and rebuild their daily aggregates.

    Both tables are replaced partition by partition, so the dates not asked
    for survive in both and a rerun (or a resumed run) leaves both as one
    clean run would.  The aggregate is computed from the freshly ingested
    partitions, read back with partition pruning.  Returns the aggregate rows
    of the refreshed dates.
    """
    requested = None if dates is None else list(dates)
    ingest_market_events(raw, events_target, requested)
    if requested is None:
        # Every date present in the input: a short list, read once from the time column.
        found = [
            r[0] for r in to_market_events(raw).select("event_date").where(F.col("event_date").isNotNull())
            .distinct().collect()
        ]
    else:
        found = requested
    events = read_market_events(spark, events_target).where(_dates_filter(found))
    daily = event_types_daily(events)
    write_event_types_daily(daily, daily_target)
    if requested is not None:
        # a date has aggregates exactly if it has events, which are cheaper to look at
        _clear_missing_dates(events, daily_target, requested, schemas.EVENT_TYPES_DAILY)
    return read_event_types_daily(spark, daily_target).where(_dates_filter(found))


def daily_marketplace_refresh_job(
    spark: SparkSession,
    tables_dir: str,
    dates: Iterable[dt.date | str] | None = None,
    events_target: str | None = None,
    daily_target: str | None = None,
) -> DataFrame:
    """Re-ingest given dates and rebuild their daily aggregates, leaving other dates untouched in both tables."""
    return daily_marketplace_refresh(
        spark,
        read_shop_events(spark, tables_dir),
        events_target or table_path(spark, tables_dir, "refresh_market_events"),
        daily_target or table_path(spark, tables_dir, "refresh_event_types_daily"),
        dates,
    )


# ---------------------------------------------------------------- rankings and counts


def top_categories_by_views(events: DataFrame) -> DataFrame:
    """View events per ``category_code`` (NULL is a group), most viewed first."""
    return (
        events.where(F.col("event_type") == "view")
        .groupBy("category_code")
        .agg(F.count(F.lit(1)).alias("view_count"))
        .orderBy(F.col("view_count").desc())
    )


def top_categories_by_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View events per category code over the whole table, most viewed first."""
    return top_categories_by_views(read_shop_events(spark, tables_dir))


def category_level_views(events: DataFrame) -> DataFrame:
    """View counts per first three levels of the category path (missing levels NULL)."""
    c1, c2, c3 = category_levels("category_code", 3)
    return (
        events.where(F.col("event_type") == "view")
        .groupBy(c1.alias("cat_1"), c2.alias("cat_2"), c3.alias("cat_3"))
        .agg(F.count(F.lit(1)).alias("views"))
    )


def category_level_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """View counts per first three levels of the category path."""
    return category_level_views(read_shop_events(spark, tables_dir))


def top_brands_per_category(events: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most viewed ``(cat_1, brand)`` groups within each second-level category.

    Views are counted per ``(cat_1, cat_2, brand)`` and numbered within
    ``cat_2`` by views, then ``cat_1`` and ``brand`` ascending with NULLs
    last.  The window runs on the aggregated groups, not on raw rows.
    """
    c1, c2 = category_levels("category_code", 2)
    counts = (
        events.where(F.col("event_type") == "view")
        .groupBy(c1.alias("cat_1"), c2.alias("cat_2"), "brand")
        .agg(F.count(F.lit(1)).alias("views"))
    )
    w = Window.partitionBy("cat_2").orderBy(
        F.col("views").desc(), F.col("cat_1").asc_nulls_last(), F.col("brand").asc_nulls_last()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("cat_1", "cat_2", "brand", "views", "rank")
        .orderBy("cat_2", "rank")
    )


def top_brands_per_category_job(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Top ``n`` brands by views within each second-level category."""
    return top_brands_per_category(read_shop_events(spark, tables_dir), n)


def brand_purchase_split(events: DataFrame, brand: str = "apple") -> DataFrame:
    """Purchases of ``brand`` (exact text) against all other purchases, ``"true"`` first."""
    flag = F.when(F.col("brand") == brand, F.lit("true")).otherwise(F.lit("false"))
    return (
        events.where(F.col("event_type") == "purchase")
        .groupBy(flag.alias("is_apple"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("is_apple").desc())
    )


def brand_purchase_split_job(spark: SparkSession, tables_dir: str, brand: str = "apple") -> DataFrame:
    """Purchases of one brand against all other purchases."""
    return brand_purchase_split(read_shop_events(spark, tables_dir), brand)


def user_purchase_totals(events: DataFrame) -> DataFrame:
    """Purchases and total spent per user (NULL user a group), by user."""
    return (
        events.where(F.col("event_type") == "purchase")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("purchases"), exact_sum("price").alias("total_spent"))
        .orderBy("user_id")
    )


def user_purchase_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and total spent per customer."""
    return user_purchase_totals(read_shop_events(spark, tables_dir))


# ---------------------------------------------------------------- prices and hours


def purchase_price_histogram(
    events: DataFrame, day: dt.date | str = "2019-11-10", on_out_of_range: str = "raise"
) -> DataFrame:
    """Purchase prices of one day in 258 bins of width 10 from 0 to 2580.

    See ``daybook.operators.aggregates.histogram`` for the edge cases; a price
    outside [0, 2580] fails the job unless ``on_out_of_range="drop"``.
    """
    day = as_date(day)
    purchases = events.where((F.col("event_type") == "purchase") & (F.col("event_date") == F.lit(day)))
    return histogram(purchases, "price", 0.0, 10.0, 258, on_out_of_range, "bin", "price_count")


def purchase_price_histogram_job(spark: SparkSession, tables_dir: str, day: str = "2019-11-10") -> DataFrame:
    """One day's purchase prices in 258 bins of width 10."""
    # A valid time of that day starts with the day's text: a prefix filter the
    # Parquet scan can push down before the exact check on the parsed date.
    raw = read_shop_events(spark, tables_dir).where(F.col("event_time").startswith(day))
    return purchase_price_histogram(to_market_events(raw), day)


def hourly_sales_for_week(events: DataFrame, week: int = 2) -> DataFrame:
    """Purchases and revenue by hour of day within calendar week ``week`` of every month."""
    return (
        events.where(
            (F.col("event_type") == "purchase")
            & F.col("event_date").isNotNull()
            & (week_of_month("event_date") == week)
        )
        .groupBy(F.hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("amount_of_sales"), exact_sum("price").alias("profit"))
        .orderBy("hour")
    )


def hourly_sales_for_week_job(spark: SparkSession, tables_dir: str, week: int = 2) -> DataFrame:
    """Purchases and revenue by hour for one calendar week of each month."""
    return hourly_sales_for_week(to_market_events(read_shop_events(spark, tables_dir)), week)


def hourly_running_revenue(events: DataFrame) -> DataFrame:
    """Per hour: that hour's purchases times the month's running mean price, summed over months.

    The running mean of a month at hour ``h`` covers all its purchases with
    hour ``<= h``.  Purchases are first reduced to one row per (month, hour),
    so the window runs over at most a few hundred rows per month instead of
    over raw rows.  Purchases without a readable time form a NULL hour inside
    a NULL month.
    """
    s_dec, s_special = sum_parts("price")
    per_hour = (
        events.where(F.col("event_type") == "purchase")
        .groupBy(F.month("event_time").alias("month"), F.hour("event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            s_dec.alias("s_dec"),
            s_special.alias("s_special"),
            F.count("price").alias("k"),
        )
    )
    w = Window.partitionBy("month").orderBy("hour").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running_sum = parts_value(F.sum("s_dec").over(w), F.sum("s_special").over(w))
    running = per_hour.withColumn("mean", running_sum / F.sum("k").over(w))
    return (
        running.groupBy("hour")
        .agg(
            exact_sum(F.col("n") * F.col("mean")).alias("avg_revenues_based_on_month"),
            F.sum("n").alias("avg_amount_of_sales_based_on_month"),
        )
        .orderBy("hour")
    )


def hourly_running_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, purchases times the month's running mean price, summed over months."""
    return hourly_running_revenue(to_market_events(read_shop_events(spark, tables_dir)))


def hourly_daily_average(events: DataFrame) -> DataFrame:
    """Mean daily purchases and revenue per (month number, hour).

    A month's days are its distinct dates with any event.  One scan reduces
    the rows to one per (date, hour) - at most 24 per day - and both the days
    per month (a window over that small result) and the purchases per
    (month, hour) come from it.
    """
    is_purchase = F.col("event_type") == "purchase"
    s_dec, s_special = sum_parts(F.when(is_purchase, F.col("price")))
    per_date_hour = (
        events.where(F.col("event_date").isNotNull())
        .groupBy("event_date", F.hour("event_time").alias("hour"))
        .agg(
            F.count(F.when(is_purchase, F.lit(1))).alias("n"),
            s_dec.alias("s_dec"),
            s_special.alias("s_special"),
        )
        .withColumn("month", F.month("event_date"))
    )
    month = Window.partitionBy("month")
    with_days = per_date_hour.withColumn("days", F.size(F.collect_set("event_date").over(month)))
    sales = (
        with_days.groupBy("month", "hour", "days")
        .agg(F.sum("n").alias("n"), F.sum("s_dec").alias("s_dec"), F.sum("s_special").alias("s_special"))
        .where(F.col("n") > 0)
    )
    return sales.select(
        "month",
        "hour",
        (F.col("n") / F.col("days")).alias("avg_sales"),
        (parts_value("s_dec", "s_special") / F.col("days")).alias("avg_revenue"),
    )


def hourly_daily_average_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily purchases and revenue per month and hour."""
    return hourly_daily_average(to_market_events(read_shop_events(spark, tables_dir)))


def purchases_by_week_of_month(events: DataFrame) -> DataFrame:
    """Purchases and revenue per (month number, calendar week of the month)."""
    return (
        events.where((F.col("event_type") == "purchase") & F.col("event_date").isNotNull())
        .groupBy(F.month("event_date").alias("month"), week_of_month("event_date").alias("week"))
        .agg(F.count(F.lit(1)).alias("sales"), exact_sum("price").alias("revenue"))
    )


def purchases_by_week_of_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per month and calendar week of the month."""
    return purchases_by_week_of_month(to_market_events(read_shop_events(spark, tables_dir)))


def daily_purchase_price_stats(events: DataFrame) -> DataFrame:
    """Per day: purchases and the minimum, maximum and total purchase price."""
    return (
        events.where((F.col("event_type") == "purchase") & F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            exact_sum("price").alias("sum_price"),
        )
    )


def daily_purchase_price_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, purchases and the lowest, highest and total price."""
    return daily_purchase_price_stats(to_market_events(read_shop_events(spark, tables_dir)))


# ---------------------------------------------------------------- checks and quarantine


def event_date_range(events: DataFrame) -> DataFrame:
    """One row: first and last event date, all rows, and rows without a readable time."""
    return events.agg(
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("event_time").isNull(), F.lit(1))).alias("rows_without_time"),
    )


def event_date_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row check: first and last date, rows, rows without a readable time."""
    return event_date_range(to_market_events(read_shop_events(spark, tables_dir)))


def purchase_price_summary(events: DataFrame) -> DataFrame:
    """One row over all purchases: lowest, highest and total price, priced purchases and all purchases.

    A quick range check before building histograms: prices outside the
    expected range show here first.  NULL prices are skipped by the price
    figures and counted in ``purchases``.
    """
    purchases = events.where(F.col("event_type") == "purchase")
    return purchases.agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_sum("price").alias("sum_price"),
        F.count("price").alias("priced_purchases"),
        F.count(F.lit(1)).alias("purchases"),
    )


def purchase_price_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row range check of purchase prices."""
    return purchase_price_summary(read_shop_events(spark, tables_dir))


def event_duplicate_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows before and after removing exact repeats over all nine raw columns."""
    return duplicate_audit(read_shop_events(spark, tables_dir))


def distinct_events(raw: DataFrame) -> DataFrame:
    """The raw rows with exact repeats removed (NULL equal to NULL)."""
    return meet_equal_rows(raw).distinct()


def distinct_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows with exact repeats removed."""
    return distinct_events(read_shop_events(spark, tables_dir))


def bad_events(raw: DataFrame) -> DataFrame:
    """Raw rows whose time is missing or unreadable, unchanged, with a ``reason``.

    ``missing_time``: NULL or blank text.  ``bad_time``: text whose first 19
    characters are not a valid ``yyyy-MM-dd HH:mm:ss`` time.
    """
    missing = F.col("event_time").isNull() | (F.trim("event_time") == "")
    unreadable = parse_event_time("event_time").isNull()
    reason = F.when(missing, F.lit("missing_time")).when(unreadable, F.lit("bad_time"))
    return raw.select(*RAW_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def quarantine_bad_events(raw: DataFrame, target: str) -> None:
    """Write the unreadable rows to the quarantine table ``target``, replacing it."""
    bad_events(raw).write.mode("overwrite").parquet(target)


def quarantine_bad_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose time is missing or unreadable, set aside with the reason."""
    target = table_path(spark, tables_dir, "quarantine_events")
    quarantine_bad_events(read_shop_events(spark, tables_dir), target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------- SQL statements of the same results

EVENT_TYPES_DAILY_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(ts AS DATE) AS event_date, category_id, event_type,
       count(*) AS event_count, count(DISTINCT user_id) AS distinct_customer_count
FROM ev WHERE ts IS NOT NULL
GROUP BY 1, 2, 3
"""

INGESTED_EVENTS_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(ts AS TIMESTAMP) AS event_time, event_type, product_id, category_id, category_code,
       brand, price, user_id, user_session, CAST(ts AS DATE) AS event_date
FROM ev
"""

TOP_CATEGORIES_BY_VIEWS_SQL = """
SELECT category_code, count(*) AS view_count
FROM shop_events WHERE event_type = 'view'
GROUP BY category_code ORDER BY view_count DESC
"""

CATEGORY_LEVEL_VIEWS_SQL = """
SELECT string_split(category_code, '.')[1] AS cat_1,
       string_split(category_code, '.')[2] AS cat_2,
       string_split(category_code, '.')[3] AS cat_3,
       count(*) AS views
FROM shop_events WHERE event_type = 'view'
GROUP BY 1, 2, 3
"""

TOP_BRANDS_PER_CATEGORY_SQL = """
WITH c AS (
  SELECT string_split(category_code, '.')[1] AS cat_1,
         string_split(category_code, '.')[2] AS cat_2,
         brand, count(*) AS views
  FROM shop_events WHERE event_type = 'view'
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY cat_2
             ORDER BY views DESC, cat_1 ASC NULLS LAST, brand ASC NULLS LAST) AS INTEGER) AS rank
  FROM c
)
SELECT cat_1, cat_2, brand, views, rank FROM r WHERE rank <= 3
ORDER BY cat_2 NULLS FIRST, rank
"""

BRAND_PURCHASE_SPLIT_SQL = """
SELECT CASE WHEN brand = 'apple' THEN 'true' ELSE 'false' END AS is_apple, count(*) AS count
FROM shop_events WHERE event_type = 'purchase'
GROUP BY 1 ORDER BY 1 DESC
"""

USER_PURCHASE_TOTALS_SQL = """
SELECT user_id, count(*) AS purchases, CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS total_spent
FROM shop_events WHERE event_type = 'purchase'
GROUP BY user_id ORDER BY user_id NULLS FIRST
"""

PURCHASE_PRICE_HISTOGRAM_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(CASE WHEN price IS NULL THEN NULL
                 WHEN isnan(price) THEN 258
                 WHEN price = 2580 THEN 257
                 ELSE floor(price / 10) END AS DOUBLE) AS bin,
       count(price) AS price_count
FROM ev
WHERE event_type = 'purchase' AND CAST(ts AS DATE) = DATE '2019-11-10'
GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

HOURLY_SALES_FOR_WEEK_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS amount_of_sales,
       CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS profit
FROM ev
WHERE event_type = 'purchase' AND ts IS NOT NULL
  AND (day(ts) + dayofweek(date_trunc('month', ts)) - 1) // 7 + 1 = 2
GROUP BY 1 ORDER BY 1
"""

HOURLY_RUNNING_REVENUE_SQL = PARSED_EVENTS_SQL + """
, mh AS (
  SELECT month(ts) AS m, hour(ts) AS h, count(*) AS n, sum(CAST(price AS DECIMAL(38, 10))) AS s,
         count(price) AS k
  FROM ev WHERE event_type = 'purchase' GROUP BY 1, 2
), r AS (
  SELECT h, n,
         CAST(sum(s) OVER (PARTITION BY m ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
              AS DOUBLE)
         / nullif(sum(k) OVER (PARTITION BY m ORDER BY h RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
         AS mean
  FROM mh
)
SELECT CAST(h AS INTEGER) AS hour,
       CAST(sum(CAST(n * mean AS DECIMAL(38, 10))) AS DOUBLE) AS avg_revenues_based_on_month,
       CAST(sum(n) AS BIGINT) AS avg_amount_of_sales_based_on_month
FROM r GROUP BY h ORDER BY h NULLS FIRST
"""

HOURLY_DAILY_AVERAGE_SQL = PARSED_EVENTS_SQL + """
, days AS (
  SELECT month(ts) AS m, count(DISTINCT CAST(ts AS DATE)) AS d FROM ev WHERE ts IS NOT NULL GROUP BY 1
), p AS (
  SELECT month(ts) AS m, hour(ts) AS h, count(*) AS n, CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS s
  FROM ev WHERE ts IS NOT NULL AND event_type = 'purchase' GROUP BY 1, 2
)
SELECT CAST(p.m AS INTEGER) AS month, CAST(p.h AS INTEGER) AS hour,
       p.n / days.d AS avg_sales, p.s / days.d AS avg_revenue
FROM p JOIN days USING (m)
"""

PURCHASES_BY_WEEK_OF_MONTH_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(month(ts) AS INTEGER) AS month,
       CAST((day(ts) + dayofweek(date_trunc('month', ts)) - 1) // 7 + 1 AS INTEGER) AS week,
       count(*) AS sales, CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM ev WHERE event_type = 'purchase' AND ts IS NOT NULL
GROUP BY 1, 2
"""

DAILY_PURCHASE_PRICE_STATS_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(ts AS DATE) AS event_date, count(*) AS purchases,
       min(price) AS min_price, max(price) AS max_price,
       CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS sum_price
FROM ev WHERE event_type = 'purchase' AND ts IS NOT NULL
GROUP BY 1
"""

EVENT_DATE_RANGE_SQL = PARSED_EVENTS_SQL + """
SELECT min(CAST(ts AS DATE)) AS min_event_date, max(CAST(ts AS DATE)) AS max_event_date,
       count(*) AS total_rows, count(*) FILTER (WHERE ts IS NULL) AS rows_without_time
FROM ev
"""

EVENT_DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_events)) AS repeated_rows
FROM shop_events
"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM shop_events"

QUARANTINE_BAD_EVENTS_SQL = PARSED_EVENTS_SQL + """
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session,
       CASE WHEN event_time IS NULL OR trim(event_time) = '' THEN 'missing_time' ELSE 'bad_time' END
         AS reason
FROM ev WHERE ts IS NULL
"""

PURCHASE_PRICE_SUMMARY_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price,
       CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) AS sum_price,
       count(price) AS priced_purchases, count(*) AS purchases
FROM shop_events WHERE event_type = 'purchase'
"""
