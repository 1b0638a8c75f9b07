"""Streaming queries over arriving files.

* ``stream_ingest_market_events``: raw marketplace files to the
  ``event_date``-partitioned event table (file sink, exactly once).
* ``stream_event_types_daily``: daily counts per category and type, late
  rows included; no day is ever closed, so there is no watermark.
* ``stream_region_user_counts``: per-user counts of regional call lines.
* ``stream_city_event_counts``: running counts per city.
* ``stream_open_carts``: products that customers left in their carts.

Distinct customers cannot be counted by a streaming aggregate directly, so
``stream_event_types_daily`` keeps rows per (day, category, type, user) as
state and rebuilds the touched days of the daily table from them after each
batch; there is no watermark, so that state grows with the distinct keys and
``scale_settings`` puts it in RocksDB.  Every query runs with ``availableNow``
by default: it processes all files present and stops.  Pass another trigger
(for example ``{"processingTime": "1 minute"}``) to keep it running; the
returned ``StreamingQuery`` stops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from daybook import schemas
from daybook.plans.marketplace import PARSED_EVENTS_SQL, read_market_events, to_market_events
from daybook.session import stream_checkpoint, table_path
from daybook.sources.tables import one_task_per_partition, overwrite_partitions

EVENT_TYPES_DAILY_DDL = (
    "event_date date, category_id long, event_type string, event_count long, distinct_customer_count long"
)


def arriving_files(
    spark: SparkSession, source_dir: str, schema: StructType, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream of Parquet files landing in ``source_dir`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(writer, trigger: dict | None) -> StreamingQuery:
    """Start the query; a run-to-completion trigger (the default) is awaited before returning."""
    trigger = trigger or {"availableNow": True}
    query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def stream_ingest_market_events(
    raw_stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append parsed marketplace rows to ``target`` partitioned by ``event_date``.

    The file sink records committed files in its metadata log, so a restart
    from ``checkpoint`` neither loses nor repeats rows; late rows land in their
    own date's partition whenever they arrive.
    """
    writer = (
        to_market_events(raw_stream)
        .writeStream.format("parquet")
        .partitionBy("event_date")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .outputMode("append")
    )
    return _run(writer, trigger)


def stream_ingest_market_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming ingest of arriving marketplace files into the date-partitioned table."""
    target = table_path(spark, tables_dir, "stream_market_events", follows_arrivals=True)
    raw = arriving_files(spark, tables_dir, schemas.SHOP_EVENTS, "shop_events.parquet")
    stream_ingest_market_events(raw, target, stream_checkpoint(spark, target))
    return read_market_events(spark, target)


OPEN_CARTS_DDL = "user_id long, product_id long, carted_at timestamp_ntz"


OPEN_CARTS_SQL = PARSED_EVENTS_SQL + """
SELECT user_id, product_id, max(ts) AS carted_at FROM ev c
WHERE event_type = 'cart' AND ts IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM ev e WHERE e.event_type IN ('remove_from_cart', 'purchase') AND e.user_id = c.user_id AND e.product_id = c.product_id AND e.ts >= c.ts)
GROUP BY 1, 2
"""
