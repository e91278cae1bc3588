"""Run one job from the command line and write its result as Parquet.

    python -m callweave call_triangles /data/raw --out /data/results/triangles
    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt -m callweave ...

``JOB`` is a job function name from ``callweave.plans`` or
``callweave.streaming`` (``--list`` prints them); ``DATA_DIR`` holds the raw
tables as ``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from callweave.session import build_session

MODULES = ["callweave.plans.call_graph", "callweave.plans.relations", "callweave.plans.followers",
           "callweave.plans.files", "callweave.plans.documents", "callweave.plans.reports",
           "callweave.plans.activity", "callweave.plans.cell_store", "callweave.plans.ingest",
           "callweave.plans.approx", "callweave.streaming.calls", "callweave.streaming.files", "callweave.streaming.topics"]


def jobs() -> dict[str, object]:
    """Public functions of ``(spark, data_dir, ...)`` that return a DataFrame."""
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr, fn in vars(mod).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="callweave", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="folder for the result as Parquet")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir or not args.out:
        parser.error("give a known JOB, a DATA_DIR and --out")
    spark = build_session(app_name=f"callweave-{args.job}")
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
