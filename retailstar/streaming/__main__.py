"""Run a streaming job over a landing folder of sales Parquet files.

    python -m retailstar.streaming fact_load --landing DIR --feeds DIR \\
        --output DIR --checkpoint DIR [--once]

Jobs: ``fact_load`` (appends fact rows), ``monthly_revenue`` and
``daily_region_revenue`` (republish the running totals).  ``--feeds`` is
the folder with the products and stores feeds.  ``--once`` processes what
has landed and stops; otherwise the query runs until stopped.  A restart
with the same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

import argparse
import sys

from retailstar import session
from retailstar.sources.feeds import read_feed
from retailstar.streaming import jobs as sj

JOBS = ("fact_load", "monthly_revenue", "daily_region_revenue")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m retailstar.streaming")
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--landing", required=True, help="folder where sales files land")
    parser.add_argument("--feeds", help="folder with the products and stores feeds")
    parser.add_argument("--output", required=True, help="fact table or result folder")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder on shared storage")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.job != "monthly_revenue" and not args.feeds:
        parser.error(f"{args.job} needs --feeds")
    spark = session.builder(args.master).getOrCreate()
    stream = sj.arriving_sales(spark, args.landing, args.max_files)
    if args.job == "fact_load":
        products = read_feed(spark, args.feeds, "products")
        query = sj.start_fact_load(stream, products, args.output, args.checkpoint, args.once)
    elif args.job == "monthly_revenue":
        query = sj.start_monthly_revenue(stream, args.output, args.checkpoint, args.once)
    else:
        stores = read_feed(spark, args.feeds, "stores")
        query = sj.start_daily_region_revenue(stream, stores, args.output, args.checkpoint, args.once)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
