r"""Run one job from the command line and write its result.

    python -m newsfunnel daily_by_platform /data/monitoring /data/reports/daily_by_platform
    spark-submit --py-files newsfunnel.zip newsfunnel/__main__.py \
        overview_report /data/monitoring /data/reports/overview

The job reads the tables under TABLES_DIR (one `<table>.parquet` per table)
and its result is written to the new folder OUTPUT (Parquet by default).  `--as-of`
sets the reporting date of jobs that take one, `--project` the project of
single-project jobs.  Without OUTPUT the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from newsfunnel import jobs
from newsfunnel.session import build_session


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> None:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="newsfunnel", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(runnable))
    parser.add_argument("tables_dir")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--project", type=int)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    fn = runnable[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.project is not None and "project_id" in params:
        kwargs["project_id"] = args.project
    spark = build_session(master=args.master)
    result = fn(spark, args.tables_dir, **kwargs)
    if args.output:
        if args.format == "csv":
            # CSV has no nested types: arrays and structs are written as JSON text.
            from pyspark.sql import functions as F

            nested = ("array", "struct", "map")
            result = result.select(*[
                F.to_json(f.name).alias(f.name) if f.dataType.typeName() in nested else F.col(f.name)
                for f in result.schema.fields])
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        result.show(40, truncate=False)


if __name__ == "__main__":
    main()
