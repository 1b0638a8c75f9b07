"""Explicit schemas of the raw deliveries and the tables the jobs write.

Reading with an explicit schema avoids the extra pass that inference costs and
keeps types stable when a delivery happens to be empty or oddly filled.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Marketplace click-stream as delivered: one row per CSV line, time still text.
SHOP_EVENTS = _struct(
    ("event_time", StringType()),
    ("event_type", StringType()),
    ("product_id", LongType()),
    ("category_id", LongType()),
    ("category_code", StringType()),
    ("brand", StringType()),
    ("price", DoubleType()),
    ("user_id", LongType()),
    ("user_session", StringType()),
)

# Ingested marketplace events, partitioned by event_date.
MARKET_EVENTS = _struct(
    ("event_time", TimestampNTZType()),
    ("event_type", StringType()),
    ("product_id", LongType()),
    ("category_id", LongType()),
    ("category_code", StringType()),
    ("brand", StringType()),
    ("price", DoubleType()),
    ("user_id", LongType()),
    ("user_session", StringType()),
    ("event_date", DateType()),
)

EVENT_TYPES_DAILY = _struct(
    ("event_date", DateType()),
    ("category_id", LongType()),
    ("event_type", StringType()),
    ("event_count", LongType()),
    ("distinct_customer_count", LongType()),
)

# One row per shopping session and customer, partitioned by session_date.
SHOP_SESSIONS = _struct(
    ("user_session", StringType()),
    ("user_id", LongType()),
    ("session_date", DateType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("entry_product_id", LongType()),
    ("views", LongType()),
    ("carts", LongType()),
    ("purchases", LongType()),
    ("products", LongType()),
    ("revenue", DoubleType()),
)

# Raw song rows as in the source CSV.
TRACKS_RAW = _struct(
    ("track_id", StringType()),
    ("name", StringType()),
    ("popularity", IntegerType()),
    ("duration_ms", IntegerType()),
    ("explicit", IntegerType()),
    ("artists", StringType()),
    ("release_date", StringType()),
    ("danceability", DoubleType()),
    ("energy", DoubleType()),
    ("speechiness", DoubleType()),
    ("acousticness", DoubleType()),
    ("liveness", DoubleType()),
    ("valence", DoubleType()),
)

AUDIO_COLUMNS = ("danceability", "energy", "speechiness", "acousticness", "liveness", "valence")

# One row per track and artist.
ARTIST_ROWS = _struct(
    ("name", StringType()),
    ("popularity", IntegerType()),
    *((c, DoubleType()) for c in AUDIO_COLUMNS),
    ("release_year", IntegerType()),
    ("artists", StringType()),
    ("name_artist", StringType()),
)

CITY_EVENTS = _struct(
    ("event_id", StringType()),
    ("date", StringType()),
    ("city", StringType()),
    ("skew_key", StringType()),
)

# Data lines of the regional daily call files, with the file they came from.
CALL_ROWS = _struct(
    ("file_path", StringType()),
    ("user_id", StringType()),
    ("call_region", StringType()),
    ("call_time", StringType()),
)

CALL_FILES = _struct(
    ("file_path", StringType()),
    ("modified_at", TimestampNTZType()),
)

REGION_COUNTS = _struct(
    ("date", DateType()),
    ("region", StringType()),
    ("user_id", IntegerType()),
    ("count", IntegerType()),
)

REGION_LINES = _struct(
    ("region", StringType()),
    ("date", DateType()),
    ("user_id", IntegerType()),
    ("call_region", StringType()),
    ("call_time", IntegerType()),
)

PROFILE = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("columns", ArrayType(StringType()), True),
        StructField("row_count", LongType(), True),
        StructField("size_bytes", LongType(), True),
    ]
)

FILE_MANIFEST = _struct(
    ("file_path", StringType()),
    ("region", StringType()),
    ("file_date", DateType()),
    ("modified_at", TimestampNTZType()),
    ("data_lines", LongType()),
    ("is_empty", BooleanType()),
)
