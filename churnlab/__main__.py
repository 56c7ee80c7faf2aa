"""Run one report or job of ``churnlab.plans`` from the command line.

    python -m churnlab holdout_risk_ranking /data/tables --out /data/out/ranking
    spark-submit --py-files churnlab.zip churnlab/__main__.py profile_job /data/tables --show 20
    python -m churnlab train_from_csv /data/export /data/model
    python -m churnlab score_with_unit /data/pending.parquet /data/model/model /data/scores

The session comes from the environment (``spark-submit`` settings or a local
default); jobs that write use the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from churnlab.plans import catalog, customer_jobs, explain_jobs, export_jobs, file_jobs, request_jobs, stream_jobs, surname_jobs


def resolve(name: str):
    """The report or job of that name; functions that a module only imports don't count."""
    for candidate in (name, f"{name}_report"):
        for module in (catalog, customer_jobs, explain_jobs, export_jobs, file_jobs, request_jobs, stream_jobs, surname_jobs):
            fn = getattr(module, candidate, None)
            if getattr(fn, "__module__", None) == module.__name__ and not candidate.startswith("_"):
                return fn
    raise SystemExit(f"unknown report or job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnlab", description=__doc__.split("\n\n")[0])
    parser.add_argument("name", help="report or job, e.g. train_job or summary_stats")
    parser.add_argument("paths", nargs="+", help="folder holding the Parquet tables, or the paths that the job names")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode for --out")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"churnlab-{args.name}").getOrCreate()
    result = resolve(args.name)(spark, *args.paths)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
