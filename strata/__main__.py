"""Command line: run one job, or the whole pipeline, on the current Spark session.

    python -m strata run reports:sales_summary /data/shop --output /out/sales_summary
    python -m strata medallion /lake/shop

``run`` takes ``module:function`` under ``strata.plans`` (a job of
``(spark, data_dir)``) and writes its result as Parquet (or prints the first
rows without ``--output``).  ``medallion`` ingests ``<lake>/landing/<dataset>``
and builds bronze, silver and gold under the lake root.  Session settings
(master, ``spark.checkpoint.dir``, memory) come from ``spark-submit`` or the
environment.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from strata.config import LakeConfig
from strata.plans.pipeline import reconcile, run_medallion


def _job(spec: str):
    module, _, name = spec.partition(":")
    if not name:
        raise SystemExit("a job is written module:function, e.g. reports:sales_summary")
    return getattr(importlib.import_module(f"strata.plans.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job over a folder of source tables")
    run.add_argument("job", help="module:function under strata.plans")
    run.add_argument("data_dir", help="folder holding the source tables")
    run.add_argument("--output", help="write the result here as Parquet (default: print rows)")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    lake = sub.add_parser("medallion", help="run the whole pipeline over a lake root")
    lake.add_argument("root", help="lake root holding landing/<dataset> folders")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("strata").getOrCreate()
    if args.command == "run":
        df = _job(args.job)(spark, args.data_dir)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.rows, truncate=False)
    else:
        config = LakeConfig(root=args.root.rstrip("/"))
        run_medallion(spark, config)
        reconcile(spark, config).show(truncate=False)


if __name__ == "__main__":
    main()
