"""Run one job from the command line and write its result as Parquet.

    python -m reelhouse list
    python -m reelhouse <job> <exports_folder> <output_folder> [--checkpoint-dir DIR]

Jobs are the public functions of ``reelhouse.jobs`` taking ``(spark, source_dir)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from reelhouse import jobs
from reelhouse.session import build_session


def available_jobs() -> dict:
    found = {}
    for info in pkgutil.iter_modules(jobs.__path__):
        if info.name.startswith("reference_"):
            continue
        module = importlib.import_module(f"reelhouse.jobs.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse", description="Run a warehouse job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw exports as Parquet")
    parser.add_argument("output", nargs="?", help="folder to write the result to as Parquet")
    parser.add_argument("--checkpoint-dir", help="shared work folder, used when the cluster sets none")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name in sorted(registry):
            print(f"{name:42s} {(registry[name].__doc__ or '').strip().splitlines()[0] if registry[name].__doc__ else ''}")
        return
    if args.job not in registry or not args.source_dir or not args.output:
        parser.error("give a known job, the exports folder and an output folder")
    spark = build_session(f"reelhouse-{args.job}", checkpoint_dir=args.checkpoint_dir)
    registry[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
