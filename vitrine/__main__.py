"""Run one job from the command line.

    python -m vitrine --list
    python -m vitrine daily_latest_item /data/catalog [--out /data/answers/latest] [--rows 20]
    python -m vitrine ask /data/catalog --store /data/answers --day 2016-05-31 --color Blue

``ask`` answers from the store, which it builds from the catalogue on first use.
Without ``--out`` the first rows are printed; with it the result is written
as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from vitrine.plans import catalog, colors, days, feed, history, listings, quality, reports, service, store, trends

MODULES = (catalog, days, colors, store, feed, quality, history, reports, listings, trends, service)


def jobs() -> dict:
    """Every ``job(spark, data_dir)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and returns_frame and fn.__doc__:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--store", help="folder of the lasting store that `ask` answers from")
    parser.add_argument("--day", help="day to ask for, yyyy-MM-dd")
    parser.add_argument("--color", help="colour to ask for")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            print(f"{name:40s} {known[name].__doc__.strip().splitlines()[0]}")
        return
    spark = SparkSession.builder.appName(f"vitrine-{args.job}").getOrCreate()
    if args.job == "ask":
        if not args.store or (args.day is None and args.color is None):
            parser.error("ask needs --store and --day or --color")
        result = service.ask(spark, args.store, args.data_dir, args.day, args.color)
    else:
        result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
