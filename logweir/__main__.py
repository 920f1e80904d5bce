"""Run one job from the command line.

    python -m logweir --list
    python -m logweir latency_by_source /data/pipeline --show 20
    python -m logweir ingest_job /data/pipeline --output /data/out/appended

A job is any plan function ``f(spark, tables_dir)`` in ``logweir.plans``.
``--master`` and ``--conf key=value`` configure the session; jobs that write
keep their work under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

PLAN_MODULES = ["reports", "delivery", "store", "runs", "admission", "streams"]


def jobs() -> dict:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"logweir.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "base_dir"]:
                found[attr] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logweir", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list:
        for name, fn in sorted(table.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not args.job or not args.tables_dir or args.job not in table:
        parser.error("give a job (see --list) and a folder of tables")
    from logweir.session import build_session
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"logweir-{args.job}", master=args.master, conf=conf)
    result = table[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
