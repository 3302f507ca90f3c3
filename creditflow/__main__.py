"""Run one job from the command line and store its result.

    python -m creditflow <job> <data_dir> <output_path> [--format parquet|csv] [--models-dir DIR]
    python -m creditflow publish_request_model <data_dir> --models-dir DIR
    python -m creditflow --list

``<job>`` is a function name in ``creditflow.jobs.features``, ``tables``,
``requests``, ``models``, ``scoring``, ``reports`` or ``history``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["features", "tables", "requests", "models", "scoring", "reports", "history"]


def available_jobs() -> dict:
    jobs = {}
    for name in MODULES:
        module = importlib.import_module(f"creditflow.jobs.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed in (["spark", "data_dir"], ["spark", "data_dir", "models_dir"]):
                jobs[attr] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="creditflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--models-dir", help="where stored models are, for jobs that publish or use them")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    signature = inspect.signature(jobs[args.job])
    stores_itself = signature.return_annotation == "None"
    if not args.data_dir or not (args.output or stores_itself):
        parser.error("job, data_dir and output are required")
    options = {"models_dir": args.models_dir} if "models_dir" in signature.parameters else {}
    if None in options.values():
        parser.error(f"{args.job} needs --models-dir")
    from creditflow.session import build_session

    spark = build_session()
    result = jobs[args.job](spark, args.data_dir, **options)
    if not stores_itself:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
