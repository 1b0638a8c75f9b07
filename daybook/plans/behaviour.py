"""What customers do: sessions, products viewed together, visits that end in a purchase, buyers that return.

All functions take market events (``marketplace.to_market_events``).  The ``*_SQL`` constants state the same results in plain
SQL over the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import schemas
from daybook.functions.expressions import exact_sum
from daybook.operators.ranks import fifth_score
from daybook.plans.marketplace import PARSED_EVENTS_SQL, read_shop_events, to_market_events
from daybook.session import cut_lineage, session_setting, table_path
from daybook.sources.files import read_partitioned
from daybook.sources.tables import shuffle_partitions, spread_partitions


def event_is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_market_events(read_shop_events(spark, tables_dir))


def store_sets(grouped: DataFrame) -> DataFrame:
    """Store ``grouped``, which collects sets, with a sorted aggregate and continue from the copy.

    A hash aggregate of sets would sort each row together with a copy of its key, in nearly twice the memory.
    """
    with session_setting(grouped.sparkSession, "spark.sql.execution.useObjectHashAggregateExec", "false"):
        return cut_lineage(grouped)


# ---------------------------------------------------------------- products viewed together


def product_pairs(views: DataFrame, part_size: int = 256) -> DataFrame:
    """Every two different products of a session, once: ``low_id, high_id``.

    ``views`` holds ``user_session, product_id``; repeated rows count once.  Each
    session becomes one list, no longer than the shop has products.  It has as
    many pairs as the square of its length, so it is cut into parts of
    ``part_size``, and every two parts become a row of their own.  These rows are
    dealt evenly over the tasks, so no task gets all pairs of a long session.
    """
    products = F.sort_array(F.collect_set("product_id")).alias("products")
    sessions = store_sets(views.groupBy("user_session").agg(products).select("products").where(F.size("products") > 1))
    last, step = F.size("products"), F.lit(part_size)
    firsts = sessions.select("products", F.explode(F.sequence(F.lit(1), last, step)).alias("first"))
    both = firsts.select("products", "first", F.explode(F.sequence("first", last, step)).alias("second"))
    parts = both.select(F.slice("products", "first", part_size).alias("lows"), F.slice("products", "second", part_size).alias("highs"))
    lows = parts.repartition(shuffle_partitions(views.sparkSession)).select(F.explode("lows").alias("low_id"), "highs")
    return lows.select("low_id", F.explode("highs").alias("high_id")).where("low_id < high_id")


def related_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most often viewed in the same sessions as each product.

    Result: ``product_id, related_id, sessions, rank``; ties go to the smaller
    ``related_id``.  Sessions are counted before each pair is turned both ways, and
    only the first ``k`` of a task's products are shuffled for ranking, so a
    product that most sessions view needs no large task.
    """
    views = events.where(event_is("view") & F.col("user_session").isNotNull() & F.col("product_id").isNotNull())
    counted = product_pairs(views.select("user_session", "product_id")).groupBy("low_id", "high_id").agg(F.count("*").alias("sessions"))
    both = F.explode(F.array(
        F.struct(F.col("low_id").alias("product_id"), F.col("high_id").alias("related_id")),
        F.struct(F.col("high_id").alias("product_id"), F.col("low_id").alias("related_id")),
    ))
    related = counted.select(both.alias("pair"), "sessions").select("pair.*", "sessions")
    order = Window.partitionBy("product_id").orderBy(F.desc("sessions"), "related_id")
    return related.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def related_products_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each product, the products most often viewed in the same sessions."""
    return related_products(read_shop_events(spark, tables_dir), k)


RELATED_PRODUCTS_SQL = """
WITH v AS (
  SELECT DISTINCT user_session, product_id FROM shop_events WHERE event_type = 'view' AND user_session IS NOT NULL
), pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS sessions
  FROM v a JOIN v b ON a.user_session = b.user_session AND a.product_id <> b.product_id GROUP BY 1, 2
)
SELECT product_id, related_id, sessions,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, related_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- visits


def category_funnel_daily(events: DataFrame) -> DataFrame:
    """Visits per day and category, and how many of them reach the cart and a purchase.

    A visit is all that a session does with one product, if it views it; it
    belongs to the day of the first view.  Result: ``event_date, category_id,
    viewed, carted, bought, abandoned``.  Only what happens at or after the first
    view counts, which the latest such event tells, so each visit is a single
    aggregation.  ``abandoned`` visits reach the cart but no purchase.
    """

    def latest(event_type: str) -> Column:
        return F.max(F.when(event_is(event_type), F.col("event_time")))

    visits = (
        events.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull())
        .where(F.col("event_type").isin("view", "cart", "purchase"))
        .groupBy("user_session", "product_id", "category_id")
        .agg(F.min(F.when(event_is("view"), F.col("event_time"))).alias("viewed_at"), latest("cart").alias("carted_at"), latest("purchase").alias("bought_at"))
        .where(F.col("viewed_at").isNotNull())
    )
    carted, bought = F.col("carted_at") >= F.col("viewed_at"), F.col("bought_at") >= F.col("viewed_at")
    return visits.groupBy(F.to_date("viewed_at").alias("event_date"), "category_id").agg(
        F.count("*").alias("viewed"),
        F.count_if(carted).alias("carted"),
        F.count_if(bought).alias("bought"),
        F.count_if(carted & ~F.coalesce(bought, F.lit(False))).alias("abandoned"),
    )


def category_funnel_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and category, how many product visits reach the cart and a purchase."""
    return category_funnel_daily(read_events(spark, tables_dir))


CATEGORY_FUNNEL_DAILY_SQL = PARSED_EVENTS_SQL + """
, kept AS (SELECT * FROM ev WHERE ts IS NOT NULL AND user_session IS NOT NULL),
visit AS (
  SELECT user_session, product_id, category_id, min(ts) AS first_view FROM kept WHERE event_type = 'view' GROUP BY ALL
), reached AS (
  SELECT first_view, category_id,
         EXISTS (SELECT 1 FROM kept k WHERE k.event_type = 'cart' AND k.ts >= first_view AND k.user_session = v.user_session
                 AND k.product_id IS NOT DISTINCT FROM v.product_id AND k.category_id IS NOT DISTINCT FROM v.category_id) AS carted,
         EXISTS (SELECT 1 FROM kept k WHERE k.event_type = 'purchase' AND k.ts >= first_view AND k.user_session = v.user_session
                 AND k.product_id IS NOT DISTINCT FROM v.product_id AND k.category_id IS NOT DISTINCT FROM v.category_id) AS bought
  FROM visit v
)
SELECT CAST(first_view AS DATE) AS event_date, category_id, count(*) AS viewed, count(*) FILTER (carted) AS carted,
       count(*) FILTER (bought) AS bought, count(*) FILTER (carted AND NOT bought) AS abandoned
FROM reached GROUP BY 1, 2
"""


# ---------------------------------------------------------------- returning buyers


def customer_retention(events: DataFrame) -> DataFrame:
    """Customers that buy again, per week of their first purchase and weeks since then.

    Result: ``cohort_week`` (a Monday), ``weeks_later, customers, cohort_size,
    retention``.  A week without returning customers has no row.  Each
    customer becomes the short set of weeks in which it buys; rows without a
    customer count for nobody.
    """
    weeks = (
        events.where(event_is("purchase") & F.col("event_date").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc("event_date", "week")).alias("weeks"))
        .select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    )
    later = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counted = weeks.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("customers"))
    # everybody buys in the first week of their cohort
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return counted.withColumn("cohort_size", size).withColumn("retention", F.col("customers") / F.col("cohort_size"))


def customer_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week of first purchase, how many customers buy again in each later week."""
    return customer_retention(read_events(spark, tables_dir))


CUSTOMER_RETENTION_SQL = PARSED_EVENTS_SQL + """
, bought AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM ev WHERE event_type = 'purchase' AND ts IS NOT NULL),
cohort AS (SELECT user_id, min(week) AS cohort_week FROM bought GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohort GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS customers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size) AS retention
FROM bought JOIN cohort USING (user_id) JOIN sizes USING (cohort_week) GROUP BY 1, 2
"""


# ---------------------------------------------------------------- shopping sessions


def shop_sessions(events: DataFrame) -> DataFrame:
    """One row per session and customer, with its times, activity, revenue and first product.

    Rows without a session or a readable time are left out.  Repeated rows
    count each time.  Of several products at the first moment, the smallest opens the session.
    Different products are counted as a set, so each scan task sends one row per session.  The set holds no more
    ids than the shop has products, however many events a session has.
    """
    bought = event_is("purchase")
    first = F.min(F.struct("event_time", "product_id"))
    sessions = events.where(F.col("user_session").isNotNull() & F.col("event_time").isNotNull()).groupBy("user_session", "user_id").agg(
        first["event_time"].alias("started_at"),
        F.max("event_time").alias("ended_at"),
        first["product_id"].alias("entry_product_id"),
        F.count_if(event_is("view")).alias("views"),
        F.count_if(event_is("cart")).alias("carts"),
        F.count_if(bought).alias("purchases"),
        F.size(F.collect_set("product_id")).cast("long").alias("products"),
        F.coalesce(exact_sum(F.when(bought, F.col("price"))), F.lit(0.0)).alias("revenue"),
    )
    return sessions.withColumn("session_date", F.to_date("started_at")).select(schemas.SHOP_SESSIONS.fieldNames())


def shop_sessions_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Replace the session table at ``target``, partitioned by ``session_date``, and return it.

    The whole table is replaced, because a late event can move a session to an earlier day.
    """
    target = target or table_path(spark, tables_dir, "shop_sessions")
    sessions = store_sets(shop_sessions(read_events(spark, tables_dir)))
    spread_partitions(sessions, ["session_date"]).write.mode("overwrite").partitionBy("session_date").parquet(target)
    return read_partitioned(spark, target, schemas.SHOP_SESSIONS).select(schemas.SHOP_SESSIONS.fieldNames())


SHOP_SESSIONS_SQL = PARSED_EVENTS_SQL + """
SELECT user_session, user_id, CAST(min(ts) AS DATE) AS session_date, min(ts) AS started_at, max(ts) AS ended_at,
       arg_min(product_id, (ts, product_id)) AS entry_product_id,
       count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT product_id) AS products,
       coalesce(CAST(sum(CAST(price AS DECIMAL(38, 10))) FILTER (event_type = 'purchase') AS DOUBLE), 0) AS revenue
FROM ev WHERE ts IS NOT NULL AND user_session IS NOT NULL GROUP BY 1, 2
"""


# ---------------------------------------------------------------- customers to address


def customer_segments(events: DataFrame) -> DataFrame:
    """Every buyer's last purchase, number of purchases and spending, each scored from 1 to 5 against all buyers.

    A score is the fifth of the buyers that the value stands in; equal values
    share a score.  Prices are rounded to cents before they are added.
    """
    buyers = cut_lineage(
        events.where(event_is("purchase") & F.col("event_time").isNotNull()).groupBy("user_id").agg(
            F.to_date(F.max("event_time")).alias("last_purchase"),
            F.count("*").alias("purchases"),
            F.coalesce(exact_sum(F.round("price", 2)), F.lit(0.0)).alias("spent"),
        )
    )
    rows = buyers.count()
    return buyers.withColumns({
        "recency_score": fifth_score(buyers, "last_purchase", rows),
        "frequency_score": fifth_score(buyers, "purchases", rows),
        "spending_score": fifth_score(buyers, "spent", rows),
    })


def customer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every buyer scored by recency, frequency and spending against all others."""
    return customer_segments(read_events(spark, tables_dir))


CUSTOMER_SEGMENTS_SQL = PARSED_EVENTS_SQL + """
, buyers AS (
  SELECT user_id, CAST(max(ts) AS DATE) AS last_purchase, count(*) AS purchases,
         coalesce(CAST(sum(CAST(round(price, 2) AS DECIMAL(38, 10))) AS DOUBLE), 0) AS spent
  FROM ev WHERE event_type = 'purchase' AND ts IS NOT NULL GROUP BY 1
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS INTEGER) AS spending_score
FROM buyers
"""


# ---------------------------------------------------------------- prices over time


def product_price_history(events: DataFrame) -> DataFrame:
    """Periods in which a product's lowest daily price stayed the same, and the price before.

    Days without a priced event do not end a period.  Events are reduced to a row per
    product and day before the windows, so a popular product is no large task.
    """
    daily = events.where(F.col("event_date").isNotNull() & (F.col("price") > 0)).groupBy("product_id", "event_date").agg(F.min("price").alias("price"))
    by_day = Window.partitionBy("product_id").orderBy("event_date")
    before = F.lag("price").over(by_day)
    changes = daily.withColumns({
        "previous_price": before, "starts": before.isNull() | (before != F.col("price")),
        "day_before": F.lag("event_date").over(by_day), "last_day": F.max("event_date").over(Window.partitionBy("product_id")),
    }).where("starts")
    last = F.coalesce(F.lead("day_before").over(by_day), "last_day")
    return changes.select("product_id", F.col("event_date").alias("first_date"), last.alias("last_date"), "price", "previous_price")


def product_price_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each product, the periods between changes of its lowest daily price."""
    return product_price_history(read_events(spark, tables_dir))


PRODUCT_PRICE_HISTORY_SQL = PARSED_EVENTS_SQL + """
, daily AS (SELECT product_id, CAST(ts AS DATE) AS day, min(price) AS price FROM ev WHERE ts IS NOT NULL AND price > 0 GROUP BY 1, 2),
run AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day) - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS g
  FROM daily
), period AS (SELECT product_id, min(day) AS first_date, max(day) AS last_date, price FROM run GROUP BY product_id, price, g)
SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY first_date) AS previous_price FROM period
"""


# ---------------------------------------------------------------- weekly interest


def weekly_category_views(events: DataFrame) -> DataFrame:
    """Views per ISO week and category, the most viewed first within each week.

    Result: ``week_start`` (the Monday), ``iso_year, iso_week, category_code,
    view_count``.  Rows without a readable time are left out; a NULL category is one group.
    """
    monday = F.trunc("event_date", "week").alias("week_start")
    views = events.where(event_is("view") & F.col("event_date").isNotNull())
    counted = views.groupBy(monday, "category_code").agg(F.count("*").alias("view_count"))
    year = F.date_part(F.lit("YEAROFWEEK"), "week_start").cast("int")
    return counted.select(
        "week_start", year.alias("iso_year"), F.weekofyear("week_start").alias("iso_week"), "category_code", "view_count"
    ).orderBy("week_start", F.desc("view_count"))


def weekly_category_views_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by views within each ISO week."""
    return weekly_category_views(read_events(spark, tables_dir))


WEEKLY_CATEGORY_VIEWS_SQL = PARSED_EVENTS_SQL + """
SELECT CAST(date_trunc('week', ts) AS DATE) AS week_start, CAST(isoyear(ts) AS INTEGER) AS iso_year, CAST(week(ts) AS INTEGER) AS iso_week,
       category_code, count(*) AS view_count
FROM ev WHERE event_type = 'view' AND ts IS NOT NULL GROUP BY ALL ORDER BY 1, 5 DESC
"""
