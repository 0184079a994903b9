"""Command line: ``python -m feedstar <command> ...``.

Commands:

* ``run-etl --staging DIR --warehouse DIR`` plus the feeds to read -- ingest
  them into the staging store, then load the warehouse only if every unit
  succeeded.  Exit status 0 when the warehouse was loaded, 1 when a unit failed
  (its error is printed and the published warehouse is left as it was).  Feeds:
  ``--survey-csv PATH`` (repeatable, ``--delimiter``), ``--reviews-url`` with
  ``--reviews-query`` (``--reviews-ranges`` tasks read it), ``--comments-url``
  with ``--comments-endpoint`` (repeatable, ``--comments-timeout``,
  ``--comments-cap``), or ``--tables DIR`` for raw tables of all three.
* ``load --staging DIR --warehouse DIR`` -- load the staging store into the
  warehouse and print the table counts.
* ``validate --warehouse DIR`` -- print the post-load audit; exit 1 if a
  check fails.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from feedstar.operators.comments import DEFAULT_CAP
from feedstar.sources.comments_api import TIMEOUT_SECONDS


def _session() -> SparkSession:
    spark = SparkSession.builder.appName("feedstar").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedstar")
    sub = parser.add_subparsers(dest="command", required=True)
    etl = sub.add_parser("run-etl")
    etl.add_argument("--tables", help="folder of raw feed tables")
    etl.add_argument("--survey-csv", action="append", default=[], help="survey CSV file or folder")
    etl.add_argument("--delimiter", default=",", help="column delimiter of the survey files")
    etl.add_argument("--reviews-url", help="JDBC URL of the review database")
    etl.add_argument("--reviews-query", help="query whose first six columns are the review columns")
    etl.add_argument("--reviews-properties", help="JSON file of JDBC properties such as user, password and driver")
    etl.add_argument("--reviews-ranges", type=int, default=1, help="key ranges in which the reviews are read at once")
    etl.add_argument("--comments-url", help="base URL of the comments API")
    etl.add_argument("--comments-endpoint", action="append", default=[], help="endpoint below the base URL")
    etl.add_argument("--comments-timeout", type=float, default=TIMEOUT_SECONDS, help="seconds to wait for an answer")
    etl.add_argument("--comments-cap", type=int, default=DEFAULT_CAP, help="comments kept of each answer")
    etl.add_argument("--staging", required=True)
    etl.add_argument("--warehouse", required=True)
    load = sub.add_parser("load")
    load.add_argument("--staging", required=True)
    load.add_argument("--warehouse", required=True)
    val = sub.add_parser("validate")
    val.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)
    if args.command == "run-etl":
        if bool(args.reviews_url) != bool(args.reviews_query):
            parser.error("--reviews-url and --reviews-query go together")
        if bool(args.comments_url) != bool(args.comments_endpoint):
            parser.error("--comments-url and --comments-endpoint go together")
        if not (args.tables or args.survey_csv or args.reviews_url or args.comments_url):
            parser.error("name at least one feed")

    from feedstar.operators import quality, reports
    from feedstar.operators.dedup import ITEM_KEY
    from feedstar.plans import ingest
    from feedstar.plans.load import load_warehouse
    from feedstar.sources.staging_store import StagingStore
    from feedstar.sources.warehouse_store import WarehouseStore

    spark = _session()
    if args.command == "run-etl":
        feeds = ingest.table_feeds(args.tables) if args.tables else []
        if args.survey_csv:
            feeds.append(ingest.survey_csv_feed(args.survey_csv, args.delimiter))
        if args.reviews_url:
            properties = None
            if args.reviews_properties:
                with open(args.reviews_properties, encoding="utf-8") as file:
                    properties = json.load(file)
            feeds.append(ingest.review_query_feed(args.reviews_url, args.reviews_query, properties, ranges=args.reviews_ranges))
        if args.comments_url:
            feeds.append(ingest.comment_api_feed(args.comments_url, args.comments_endpoint, args.comments_cap, args.comments_timeout))
        staging = StagingStore(spark, args.staging)
        started = dt.datetime.now(dt.timezone.utc)
        summary, _ = ingest.run_etl(spark, feeds, staging, WarehouseStore(spark, args.warehouse), started)
        row = summary.first()
        if not row.all_succeeded:
            log = spark.read.parquet(ingest.run_log_dir(staging)).where("not succeeded")
            for unit in log.where(log.started_at == started).orderBy("source_name", "unit").toLocalIterator():
                print(f"failed\t{unit.source_name}\t{unit.unit}\t{unit.error}", file=sys.stderr)
        print(f"all_succeeded={row.all_succeeded} total_records={row.total_records} loaded={row.loaded}")
        return 0 if row.loaded else 1
    if args.command == "load":
        result = load_warehouse(spark, StagingStore(spark, args.staging).read(), WarehouseStore(spark, args.warehouse))
        for name, n in sorted(result.counts.items()):
            print(f"{name}\t{n}")
        return 0
    tables = WarehouseStore(spark, args.warehouse).tables()
    fact = tables["feedback_fact"]
    orphans = quality.orphan_facts(fact, tables).first().orphan_facts
    dups = quality.duplicate_key_count(fact, ITEM_KEY).first().duplicate_keys
    sample = reports.star_sample(tables).count()
    print(f"star_sample\t{sample}\norphan_facts\t{orphans}\nduplicate_facts\t{dups}")
    return 0 if orphans == 0 and dups == 0 else 1


if __name__ == "__main__":
    sys.exit(main())
