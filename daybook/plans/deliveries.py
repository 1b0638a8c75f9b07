"""Loads of CSV deliveries with damaged lines: typed rows into a table, bad lines into quarantine.

A delivery is a table of lines (``line_id, file_name, line``), each a whole record.
Spark's CSV reader repairs damaged lines as well as it can; here a line with
any fault is set aside instead, with nothing guessed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from daybook import schemas
from daybook.functions.expressions import parse_event_time
from daybook.session import cut_lineage, dataset_key, table_path
from daybook.sources.files import read_table
from daybook.sources.tables import empty_slices, one_task_per_partition, overwrite_table_partitions, table_location, write_table

#: A field: quoted, with inner quotes doubled; or anything else without a comma.
FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|'
WHOLE_NUMBER = r"^[+-]?\d+\z"
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
LINE_COLUMNS = ("line_id", "file_name")


def read_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """The lines with a ``record`` of ``schema`` each, NULL where a line is bad.

    Blank lines and headers are dropped.  A bad line has another number of
    fields, a quote that never closes, text behind a closing quote, or a
    number column with text that is no number of its type.  An empty field is
    NULL, a quoted empty one an empty text; nothing is trimmed.
    """
    names = schema.fieldNames()
    text = F.concat(F.lit(","), F.col("line"))  # a comma before every field, so that no match is empty
    is_whole = text.rlike(rf"^(?:,(?:{FIELD})){{{len(names)}}}\z")
    fields = F.transform(F.when(is_whole, F.regexp_extract_all(text, F.lit(f",({FIELD})"), F.lit(1))), unquoted)
    parsed = lines.where(~F.col("line").rlike(r"^\s*\z")).withColumn("fields", fields)
    parsed = parsed.where(~F.col("fields").eqNullSafe(F.array(*map(F.lit, names))))
    texts = {field.name: F.get("fields", i) for i, field in enumerate(schema)}
    values = {field.name: typed(texts[field.name], field.dataType) for field in schema}
    is_good = F.col("fields").isNotNull()
    for name in names:
        is_good &= texts[name].isNull() | values[name].isNotNull()
    record = F.struct(*[value.alias(name) for name, value in values.items()])
    return parsed.select(*LINE_COLUMNS, "line", F.when(is_good, record).alias("record"))


def unquoted(field: Column) -> Column:
    inside = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inside).when(field != "", field)


def typed(text: Column, data_type: DataType) -> Column:
    """``text`` as a value of ``data_type``, NULL where it is none."""
    if data_type == StringType():
        return text
    number = DECIMAL_NUMBER if data_type == DoubleType() else WHOLE_NUMBER
    return F.when(text.rlike(number), text.try_cast(data_type))


def replace_files(rows: DataFrame, table: str, files: Sequence[str] | None, path: str | None = None, by: Sequence[str] = ()) -> None:
    """Make ``rows`` all that catalog table ``table`` holds of ``files`` (None: of any), creating it at ``path`` if missing.

    Loading the same files again leaves the same table.  Only the partitions
    that hold or get rows of the files are rewritten.
    """
    spark = rows.sparkSession
    exists = spark.catalog.tableExists(table)
    path = table_location(spark, table) if exists else path
    if files is None or not exists:
        write_table(one_task_per_partition(rows, by) if by else rows, table, partition_by=by, path=path)
        return
    stored = spark.table(table)
    of_files = F.col("file_name").isin(list(files))
    others = stored.where(~of_files)
    if not by:
        write_table(cut_lineage(others.unionByName(rows)), table, path=path)
        return
    touched = cut_lineage(stored.where(of_files).select(*by).unionByName(rows.select(*by)).distinct())
    same = reduce(Column.__and__, [others[c].eqNullSafe(touched[c]) for c in by])
    merged = cut_lineage(others.join(touched, same, "left_semi").unionByName(rows))
    overwrite_table_partitions(one_task_per_partition(merged.select(stored.columns), by), table)
    emptied = touched.exceptAll(merged.select(*by).distinct()).collect()  # some dates of the files at most
    empty_slices(spark, path, by, emptied, merged.drop(*by).schema)


def with_event_date(rows: DataFrame) -> DataFrame:
    """``event_time`` parsed, and its date added."""
    return rows.withColumn("event_time", parse_event_time("event_time")).withColumn("event_date", F.to_date("event_time"))


def load_delivery(
    spark: SparkSession, tables_dir: str, name: str, schema: StructType, finish: Callable[[DataFrame], DataFrame],
    files: Sequence[str] | None, table: str | None, by: Sequence[str] = (),
) -> DataFrame:
    """Load the lines of delivery ``name`` (of ``files``, or all) into ``table``, and return that."""
    table = table or f"{name}_{dataset_key(tables_dir)}"
    lines = read_table(spark, tables_dir, name)
    records = read_records(lines if files is None else lines.where(F.col("file_name").isin(list(files))), schema)
    rows = finish(records.where(F.col("record").isNotNull()).select(*LINE_COLUMNS, "record.*"))
    bad = records.where(F.col("record").isNull()).select(*LINE_COLUMNS, "line")
    path = table_path(spark, tables_dir, name, follows_arrivals=True)
    replace_files(bad, f"{table}_quarantine", files, f"{path}_quarantine")
    replace_files(rows, table, files, path, by)
    return spark.table(table).select(rows.columns)


def load_event_csv_job(
    spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None, table: str | None = None
) -> DataFrame:
    """Load marketplace events from CSV lines into a table partitioned by date; bad lines go to ``<table>_quarantine``."""
    return load_delivery(spark, tables_dir, "event_csv", schemas.SHOP_EVENTS, with_event_date, files, table, ["event_date"])


def load_track_csv_job(
    spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None, table: str | None = None
) -> DataFrame:
    """Load songs from quoted CSV lines into a table; bad lines go to ``<table>_quarantine``."""
    return load_delivery(spark, tables_dir, "track_csv", schemas.TRACKS_RAW, lambda rows: rows, files, table)


def records_sql(table: str, columns: int) -> str:
    """SQL prelude: ``good`` holds the fields ``f`` of each line of ``table`` with the right number of whole fields."""
    field = '"(?:[^"]|"")*"|[^",][^,]*|'
    return f"""
WITH cut AS (
  SELECT line_id, file_name, regexp_extract_all(',' || line, ',({field})', 1) AS f FROM {table}
  WHERE trim(line) <> '' AND regexp_full_match(',' || line, '(?:,(?:{field})){{{columns}}}')
), good AS (
  SELECT line_id, file_name, list_transform(f, lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') WHEN x <> '' THEN x END) AS f
  FROM cut
)
"""


LOAD_EVENT_CSV_SQL = records_sql("event_csv", 9) + """
SELECT line_id, file_name, TRY_CAST(substr(f[1], 1, 19) AS TIMESTAMP) AS event_time, f[2] AS event_type,
       TRY_CAST(f[3] AS BIGINT) AS product_id, TRY_CAST(f[4] AS BIGINT) AS category_id, f[5] AS category_code, f[6] AS brand,
       TRY_CAST(f[7] AS DOUBLE) AS price, TRY_CAST(f[8] AS BIGINT) AS user_id, f[9] AS user_session,
       CAST(TRY_CAST(substr(f[1], 1, 19) AS TIMESTAMP) AS DATE) AS event_date
FROM good WHERE f[1] IS DISTINCT FROM 'event_time' AND (f[3] IS NULL OR product_id IS NOT NULL)
  AND (f[4] IS NULL OR TRY_CAST(f[4] AS BIGINT) IS NOT NULL) AND (f[7] IS NULL OR TRY_CAST(f[7] AS DOUBLE) IS NOT NULL)
  AND (f[8] IS NULL OR TRY_CAST(f[8] AS BIGINT) IS NOT NULL)
"""

LOAD_TRACK_CSV_SQL = records_sql("track_csv", 13) + """
SELECT line_id, file_name, f[1] AS track_id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS popularity,
       TRY_CAST(f[4] AS INTEGER) AS duration_ms, TRY_CAST(f[5] AS INTEGER) AS explicit, f[6] AS artists, f[7] AS release_date,
       TRY_CAST(f[8] AS DOUBLE) AS danceability, TRY_CAST(f[9] AS DOUBLE) AS energy, TRY_CAST(f[10] AS DOUBLE) AS speechiness,
       TRY_CAST(f[11] AS DOUBLE) AS acousticness, TRY_CAST(f[12] AS DOUBLE) AS liveness, TRY_CAST(f[13] AS DOUBLE) AS valence
FROM good WHERE f[1] IS DISTINCT FROM 'track_id'
  AND len(list_filter(f[3:5], lambda x: x IS NOT NULL AND TRY_CAST(x AS INTEGER) IS NULL)) = 0
  AND len(list_filter(f[8:13], lambda x: x IS NOT NULL AND TRY_CAST(x AS DOUBLE) IS NULL)) = 0
"""
