"""Command line: run one job over a folder of input tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files larder.zip larder/__main__.py \
        <job> <folder> [--output <path>] [--show N] [--state <folder>] [--landed <files>]
    python -m larder <job> <folder>          (local mode)

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to that (new) path.
"""

from __future__ import annotations

import argparse
from inspect import signature

from pyspark.sql import SparkSession

from larder.plans import (
    change_files, elt, exploration, extract, feed, history, index_growth, layers, monitoring, nested_documents, quality,
    reference_foods, reports, search, silver_changes, star_schema, streaming,
)

_MODULES = (layers, reports, extract, feed, exploration, quality, reference_foods, search, streaming, monitoring, elt,
            change_files, history, index_growth, nested_documents, silver_changes, star_schema)


def jobs() -> dict:
    """Every public job function (session, folder) -> DataFrame, by name."""
    found = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.startswith("_") or not callable(value) or getattr(value, "__module__", None) != module.__name__:
                continue
            code = getattr(value, "__code__", None)
            returns = getattr(value, "__annotations__", {}).get("return")
            if code is not None and code.co_varnames[:2] == ("spark", "folder") and returns == "DataFrame":
                found.setdefault(name, value)
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="larder", description="Run one catalogue job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--state", help="folder in which the job goes on from its last run, and leaves its results for the next")
    parser.add_argument("--landed", help="folder or glob of JSON-line files to load instead of the change table")
    args = parser.parse_args(argv)
    job = available[args.job]
    if args.state and "state" not in signature(job).parameters:
        parser.error(f"{args.job} carries nothing from run to run, so it takes no --state")
    if args.landed and "landed" not in signature(job).parameters:
        parser.error(f"{args.job} loads no change files, so it takes no --landed")
    spark = SparkSession.builder.appName(f"larder-{args.job}").getOrCreate()
    options = {name: value for name, value in (("state", args.state), ("landed", args.landed)) if value}
    result = job(spark, args.folder, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
