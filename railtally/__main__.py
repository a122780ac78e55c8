"""Command line for the report jobs: ``python -m railtally <job> <directory> [options]``.

``file``      totals per station enriched from the yearly traffic file;
``flat``      the same totals enriched by the lookup service (flat replies);
``envelope``  the same, with replies wrapped in a trafficsStationBean list.

The directory holds the input files and receives the outputs.  Run it under
``spark-submit`` (or with pyspark installed) to use the cluster's session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from railtally.plans import reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railtally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["file", "flat", "envelope"])
    parser.add_argument("directory", help="folder with the input files; outputs are written there")
    parser.add_argument("--layout", choices=["local", "hdfs"], help="output layout (default from the directory)")
    parser.add_argument("--url", help="lookup service URL (flat and envelope jobs)")
    parser.add_argument("--token", help="value of the service's authorization header")
    parser.add_argument("--batch-size", type=int, default=10, help="names per lookup request")
    parser.add_argument("--concurrency", type=int, default=8, help="lookup calls in flight at most")
    parser.add_argument("--timeout", type=float, default=10.0, help="seconds per lookup call")
    args = parser.parse_args(argv)
    if args.job != "file" and not args.url:
        parser.error("--url is required for the lookup jobs")
    spark = SparkSession.builder.appName("railtally-" + args.job).getOrCreate()
    if args.job == "file":
        report = reports.run_file_job(spark, args.directory, args.layout)
    else:
        report = reports.run_lookup_job(
            spark,
            args.directory,
            args.url,
            envelope=args.job == "envelope",
            token=args.token,
            batch_size=args.batch_size,
            concurrency=args.concurrency,
            timeout=args.timeout,
            layout=args.layout,
        )
    print("{} report rows written under {}".format(report.count(), args.directory))


if __name__ == "__main__":
    main()
