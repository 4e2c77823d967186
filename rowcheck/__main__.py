"""Run a ready-made job and write its result.

    python -m rowcheck JOB BASE_DIR OUTPUT [--format parquet|csv|json] [--mode error|overwrite]
    python -m rowcheck --list

``BASE_DIR`` holds the landed tables (``emp_records.parquet`` and so on).
The output is written with Spark's writer; ``--mode error`` (the default)
refuses to replace an existing output.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from rowcheck.plans import checks, compat, corrections, documents, landing, payloads, profiles, records, streams

_MODULES = (records, documents, checks, payloads, landing, corrections, profiles, streams, compat)


def jobs() -> dict[str, object]:
    """Every public ``(spark, base_dir)`` job of the plan modules, by function name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "base_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and rest_optional and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rowcheck", description="Run a rowcheck job and write its result.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="error", choices=["error", "overwrite"])
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in available or not args.base_dir or not args.output:
        parser.error(f"unknown job or missing arguments; jobs: {', '.join(sorted(available))}")
    spark = SparkSession.builder.appName(f"rowcheck-{args.job}").getOrCreate()
    df = available[args.job](spark, args.base_dir)
    writer = df.write.mode(args.mode)
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.output)


if __name__ == "__main__":
    main()
