"""Run one job over a folder of tables from the command line.

    python -m daybook plans.marketplace.event_types_daily_job /data/tables --out /data/out/daily
    python -m daybook plans.marketplace.event_types_daily_job /data/tables --dates 2019-11-10 --set target=/data/daily
    spark-submit daybook/cli.py plans.charts.yearly_chart_job /data/tables --show 20

The job is named by its module path under ``daybook`` and must take
``(spark, tables_dir)``; ``--dates`` and ``--set`` give its other parameters.
With ``--out`` the result is written as Parquet (replacing that folder), with
``--table`` as a catalog table; otherwise its first rows are printed.  The session
comes from ``spark-submit`` settings, or a local one with ``--master``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from daybook.session import temporary_tables
from daybook.sources.tables import write_table


def resolve(name: str):
    """The job function named ``<module>.<function>`` under ``daybook``."""
    module_name, _, attr = name.rpartition(".")
    if not module_name:
        raise SystemExit("give the job as <module>.<function>, for example plans.skew.city_event_counts_job")
    module = importlib.import_module(f"daybook.{module_name}")
    try:
        return getattr(module, attr)
    except AttributeError as exc:
        raise SystemExit(f"daybook.{module_name} has no job {attr!r}") from exc


def parameters(job, dates: list[str] | None, settings: list[str]) -> dict[str, object]:
    """Keyword arguments for ``job`` from ``--dates`` and ``--set name=value``; whole numbers become ints."""
    found: dict[str, object] = {} if dates is None else {"dates": dates}
    for setting in settings:
        name, _, value = setting.partition("=")
        found[name] = int(value) if value.isdecimal() else value
    if unknown := sorted(found.keys() - inspect.signature(job).parameters.keys()):
        raise SystemExit(f"{job.__name__} has no parameter {', '.join(unknown)}")
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or print its result."""
    parser = argparse.ArgumentParser(prog="daybook", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. plans.marketplace.event_types_daily_job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--table", help="save the result as this catalog table, e.g. reports.daily")
    parser.add_argument("--dates", nargs="+", metavar="DATE", help="yyyy-MM-dd; only these dates are read and replaced")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="another parameter of the job")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[*]")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    settings = parameters(job, args.dates, args.set)

    builder = SparkSession.builder.appName(f"daybook {args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    with temporary_tables(spark):
        result = job(spark, args.tables_dir, **settings)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        if args.table:
            write_table(result, args.table)
        if not args.out and not args.table:
            result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
