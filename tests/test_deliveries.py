"""CSV deliveries with made-up damage: every line is loaded, set aside, or blank or a header."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from daybook import schemas
from daybook.plans.deliveries import load_event_csv_job, load_track_csv_job, read_records
from tests.conftest import tables_dir

LINES = "line_id long, file_name string, line string"
SESSION = "s"


def test_fields_are_read_as_quoted(spark):
    schema = "name string, size int, price double"
    good = {
        'a,1,2.5': ("a", 1, 2.5),
        ',,': (None, None, None),
        '"",-1,.5': ("", -1, 0.5),
        '"a, ""b"" c",,1e3': ('a, "b" c', None, 1000.0),
        ' x "y" ,+7,': (' x "y" ', 7, None),
        '"' + 'é""' * 20_000 + '",,': ('é"' * 20_000, None, None),
    }
    bad = ["a,1", "a,1,2,3", '"a,1,2', '"a"b,1,2', "a,unknown,2", "a, 1,2", "a,1.5,2", "a,1,NaN", 'a,"",2', "a,99999999999,2", '"a""b,1,2', ","]
    dropped = ["", "  ", "name,size,price", '"name",size,price']
    lines = spark.createDataFrame([(i, "f", line) for i, line in enumerate([*good, *bad, *dropped])], LINES)
    struct = spark.createDataFrame([], schema).schema
    found = {r.line: r.record for r in read_records(lines, struct).collect()}
    assert {line: record and tuple(record) for line, record in found.items()} == {**good, **dict.fromkeys(bad)}


def test_all_lines_add_up(spark):
    for job, name, header in ((load_event_csv_job, "event_csv", "event_time,"), (load_track_csv_job, "track_csv", "track_id,")):
        table = f"add_up.{name}"
        loaded = job(spark, tables_dir(), table=table).count()
        lines = spark.read.parquet(f"{tables_dir()}/{name}.parquet")
        left_out = lines.where((F.trim("line") == "") | F.col("line").startswith(header)).count()
        bad = spark.table(f"{table}_quarantine").count()
        assert bad > 0 and loaded + bad + left_out == lines.count()


def event(day, product):
    return f"2019-10-{day:02} 10:00:00 UTC,view,{product},1,,,1.5,7,{SESSION}"


def test_files_are_replaced_one_by_one(spark, scratch):
    folder, table = str(scratch / "delivery"), "deliveries.events"

    def deliver(lines, files=None):
        spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], LINES).write.mode("overwrite").parquet(f"{folder}/event_csv.parquet")
        for _ in range(2):  # the second load changes nothing
            loaded = load_event_csv_job(spark, folder, files, table)
            assert loaded.columns == ["line_id", "file_name", *[f.name for f in schemas.MARKET_EVENTS]]
            found = sorted((r.file_name, r.event_date and r.event_date.day, r.product_id) for r in loaded.collect())
            bad = sorted((r.file_name, r.line) for r in spark.table(f"{table}_quarantine").collect())
        return found, bad

    first = [("a", event(1, 1)), ("a", event(2, 2)), ("b", event(2, 3)), ("b", event(3, 4)), ("a", "bad a"), ("b", "bad b")]
    rows = [("a", 1, 1), ("a", 2, 2), ("b", 2, 3), ("b", 3, 4)]
    assert deliver(first) == (rows, [("a", "bad a"), ("b", "bad b")])
    # file a comes again: nothing on its first day any more, a new day, and no bad line
    again = [("a", event(2, 9)), ("a", event(4, 8)), ("b", "not asked for")]
    assert deliver(again, ["a"]) == ([("a", 2, 9), ("a", 4, 8), ("b", 2, 3), ("b", 3, 4)], [("b", "bad b")])
    assert spark.table(table).where(F.col("event_date") == dt.date(2019, 10, 1)).isEmpty()
