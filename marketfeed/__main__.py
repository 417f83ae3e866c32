"""Run one job from the command line, for ``spark-submit`` or a scheduler.

    spark-submit --py-files marketfeed.zip marketfeed/__main__.py JOB TABLES [--out PATH] [--param k=v ...]
    python -m marketfeed JOB TABLES --out PATH

``TABLES`` is the folder holding the feed's Parquet tables.  The result is
written as Parquet to ``--out`` (replacing it), or its first rows are shown.
``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marketfeed.plans import approx, capture, feed, graph, history, ingest, market, models, portfolio, returns, streams, topic, upkeep

_MODULES = (capture, feed, ingest, upkeep, topic, market, returns, history, streams, approx, graph, models, portfolio)


def jobs() -> dict:
    """Every plan function marked with ``@job``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if getattr(fn, "is_job", False) and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    return found


def parameters(job, given: dict[str, str]) -> dict:
    """The given values as numbers where the job's own defaults are numbers."""
    defaults = {name: p.default for name, p in inspect.signature(job).parameters.items()}
    if unknown := set(given) - set(defaults):
        raise ValueError(f"{job.__name__} has no parameter {', '.join(sorted(unknown))}")
    number = lambda name: type(defaults[name]) if isinstance(defaults[name], (int, float)) else str
    return {name: number(name)(value) for name, value in given.items()}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketfeed", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    params = parameters(registry[args.job], dict(p.split("=", 1) for p in args.param))
    spark = SparkSession.builder.appName(f"marketfeed-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
