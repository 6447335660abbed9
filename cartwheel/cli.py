"""Command-line entry points for the report jobs.

    python -m cartwheel <job> --input <tables folder> --output <folder> [--master local[*]]

``--input`` is the folder holding ``basket_lines.parquet``, ``listings.parquet``,
``plan_periods.parquet`` and so on; ``--output`` receives the report, replacing
earlier output. With ``--csv`` the product reports read ``--input`` as headerless
CSV files instead, one basket a line; ``product_reports``, which counts every field,
reads nothing else. Preview jobs write their rows as JSON lines.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import baskets, listings, periods
from cartwheel.session import build_session


def _preview(job: Callable[[SparkSession, str], DataFrame]):
    def run(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
        rows = job(spark, data_dir)
        rows.coalesce(1).write.mode("overwrite").json(output_dir)
        return rows

    return run


JOBS: dict[str, Callable[..., DataFrame]] = {
    "basket_load_preview": _preview(baskets.basket_load_preview),
    "listings_load_preview": _preview(listings.listings_load_preview),
    "product_reports": baskets.product_reports,
    "product_list_report": baskets.product_list_report,
    "product_count_report": baskets.product_count_report,
    "top_products_report": baskets.top_products_report,
    "price_summary_report": listings.price_summary_report,
    "luxury_room_averages_report": listings.luxury_room_averages_report,
    "best_value_capacity_report": listings.best_value_capacity_report,
    "subscription_lifecycle_report": periods.subscription_lifecycle_report,
}


CSV_JOBS = {"product_list_report", "product_count_report", "top_products_report"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartwheel", description="Run one cartwheel report job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding the <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="folder to write the report to (replaced)")
    parser.add_argument("--master", default=None, help="Spark master, for example local[*]")
    parser.add_argument("--csv", action="store_true", help="read --input as headerless CSV files of baskets (product reports only)")
    parser.add_argument("--show", action="store_true", help="print the result rows too")
    args = parser.parse_args(argv)
    if args.csv and args.job not in CSV_JOBS:
        parser.error(f"--csv works with {', '.join(sorted(CSV_JOBS))}")
    options = {"from_csv": True} if args.csv else {}
    spark = build_session(f"cartwheel-{args.job}", master=args.master)
    try:
        result = JOBS[args.job](spark, args.input, args.output, **options)
        if args.show:
            result.show(20, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
