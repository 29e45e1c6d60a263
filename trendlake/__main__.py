"""Command line: run the lake jobs on a cluster or locally.

    python -m trendlake refresh  --landing PATH --database DB [--location DIR]
    python -m trendlake folder   --path DIR --folder corona|youtube --load N --database DB
    python -m trendlake folder   --path FILE --folder upload --table NAME --database DB
    python -m trendlake watch    --corona DIR --youtube DIR --database DB [--every SECONDS]
    python -m trendlake import   --landing PATH --database DB
    python -m trendlake overview --database DB
    python -m trendlake report   --database DB --page videos|epidemic
    python -m trendlake withdraw --landing PATH --database DB --load N
    python -m trendlake restore  --database DB --table NAME --load N
    python -m trendlake drop     --database DB --table NAME [--must-exist]

``--landing`` is a Parquet landing table (one row per file with its bytes); ``folder`` and ``watch`` read
real files of any size instead. ``watch`` looks at its folders once, or again and again with ``--every``.
The exit code is 1 if a file failed. The session is taken from ``spark-submit`` when there is one.
"""

from __future__ import annotations

import argparse
import logging
import sys
import time

from pyspark.sql import DataFrame, Row, SparkSession

from trendlake.plans import ingest, lake_reports
from trendlake.plans.lake import Lake
from trendlake.sources.folders import landing_from_folder


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.appName("trendlake").getOrCreate()


def _print(df: DataFrame) -> list[Row]:
    """Print every row, tab-separated, as partitions arrive; return those of files that failed."""
    print("\t".join(df.columns))
    failed = []
    for row in df.toLocalIterator():
        print("\t".join(map(str, row)))
        if row.asDict().get("status") in (ingest.FAILED, "invalid_name"):
            failed.append(row)
    return failed


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="trendlake")
    sub = p.add_subparsers(dest="cmd", required=True)
    for name in ("refresh", "import"):
        s = sub.add_parser(name)
        s.add_argument("--landing", required=True)
        s.add_argument("--database", required=True)
        s.add_argument("--location")
    s = sub.add_parser("folder")
    s.add_argument("--path", required=True)
    s.add_argument("--folder", required=True, choices=["corona", "youtube", "upload"])
    s.add_argument("--load", type=int)
    s.add_argument("--table")
    s.add_argument("--database", required=True)
    s.add_argument("--location")
    s = sub.add_parser("watch")
    s.add_argument("--corona", required=True)
    s.add_argument("--youtube", required=True)
    s.add_argument("--every", type=float)
    s.add_argument("--database", required=True)
    s.add_argument("--location")
    s = sub.add_parser("restore")
    s.add_argument("--database", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--load", required=True, type=int)
    s = sub.add_parser("overview")
    s.add_argument("--database", required=True)
    s = sub.add_parser("report")
    s.add_argument("--database", required=True)
    s.add_argument("--page", required=True, choices=["videos", "epidemic"])
    s = sub.add_parser("withdraw")
    s.add_argument("--landing", required=True)
    s.add_argument("--database", required=True)
    s.add_argument("--load", required=True, type=int)
    s = sub.add_parser("drop")
    s.add_argument("--database", required=True)
    s.add_argument("--table", required=True)
    s.add_argument("--must-exist", action="store_true")
    args = p.parse_args(argv)
    if args.cmd == "folder" and (args.table if args.folder == "upload" else args.load) is None:
        p.error("an upload needs --table, other folders need --load")

    logging.basicConfig(level=logging.INFO)
    spark = _session()
    lake = Lake(spark, args.database, getattr(args, "location", None))
    if args.cmd == "refresh":
        result = ingest.refresh(spark, spark.read.parquet(args.landing), lake)
    elif args.cmd == "folder" and args.folder == "upload":
        files = landing_from_folder(spark, args.path, args.folder, args.load or 0, requested_table=args.table)
        if files.isEmpty():
            p.error(f"there is nothing to import at {args.path}")
        result = ingest.import_uploads(spark, files, lake)
    elif args.cmd == "watch":
        folders = {"corona": args.corona, "youtube": args.youtube}
        while args.every:
            _print(ingest.watch_folders(spark, lake, folders))
            time.sleep(args.every)
        result = ingest.watch_folders(spark, lake, folders)
    elif args.cmd == "restore":
        lake.restore(args.table, args.load)
        result = lake.row_counts()
    elif args.cmd == "folder":
        files = landing_from_folder(spark, args.path, args.folder, args.load)
        result = ingest.refresh(spark, files, lake)
    elif args.cmd == "import":
        result = ingest.import_uploads(spark, spark.read.parquet(args.landing), lake)
    elif args.cmd == "overview":
        lake.show_samples(5)
        result = lake.overview()
    elif args.cmd == "report":
        result = lake_reports.video_page(lake) if args.page == "videos" else lake_reports.covid_page(lake)
    elif args.cmd == "withdraw":
        ingest.withdraw_load(spark, spark.read.parquet(args.landing), lake, args.load)
        result = lake.row_counts()
    elif args.cmd == "drop":
        lake.drop(args.table, if_exists=not args.must_exist)
        result = lake.row_counts()
    return 1 if _print(result) else 0


if __name__ == "__main__":
    sys.exit(main())
