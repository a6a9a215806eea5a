"""Command line: run the usage audit as a Spark application.

    spark-submit -m idlescope --input-dir s3://exports/2024-07-01 \
        --output-dir s3://reports/usage --check unused_tables --check unused_columns \
        --discount 0.05

Inputs are read from ``<input-dir>/<table>.<format>``; reports are written
under ``<output-dir>/<report>``, each replaced whole. The row count of every
report written is printed.

With ``--source``, the job log comes from several places instead, such as one
per project. Those that can't be read are named and skipped, and the reports are
stored as tables whose names begin with ``--table-prefix``.
"""

import argparse
from datetime import date

from pyspark.sql import SparkSession

from idlescope.plans.audit import organization_audit, usage_audit
from idlescope.plans.inputs import AuditInputs
from idlescope.plans.params import CHECKS
from idlescope.sources.scans import DEFAULT_LOCATIONS


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="idlescope",
                                     description="Find idle warehouse tables and columns.")
    parser.add_argument("--input-dir", required=True,
                        help="folder holding job_log, table_catalog and column_catalog")
    parser.add_argument("--output-dir", required=True, help="folder the reports are written to")
    parser.add_argument("--check", action="append", default=[], choices=CHECKS,
                        help="report to build besides total_logs; repeat for both")
    parser.add_argument("--discount", default="0",
                        help="storage discount in [0, 1]; 0.05 means 5%%")
    parser.add_argument("--as-of", type=date.fromisoformat, default=None,
                        help="audit date (YYYY-MM-DD); default: the day after the newest job")
    parser.add_argument("--location", action="append", default=None,
                        help=f"job region to read; repeatable (default {list(DEFAULT_LOCATIONS)})")
    parser.add_argument("--dataset", action="append", default=[], metavar="PROJECT.DATASET",
                        help="report only this dataset; repeatable (default: all)")
    parser.add_argument("--format", default="parquet", help="input file format")
    parser.add_argument("--source", action="append", default=[], metavar="PATH",
                        help="job log to read instead of the input folder's; repeatable")
    parser.add_argument("--table-prefix", default="",
                        help="with --source: what the names of the stored tables begin with")
    args = parser.parse_args(argv)
    if args.source and args.dataset:
        parser.error("--dataset can't be combined with --source")
    return args


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("idlescope usage audit").getOrCreate()
    inputs = AuditInputs(spark, args.input_dir, args.format)
    if args.source:
        status = organization_audit(
            spark, args.source, inputs.table_catalog if "unused_tables" in args.check else None, args.output_dir,
            args.table_prefix, args.as_of, args.discount, args.location or DEFAULT_LOCATIONS,
            inputs.column_catalog if "unused_columns" in args.check else None, args.format)
        for row in status.collect():
            print(f"{row.source}\t{row.rows if row.readable else 'skipped, not readable'}")
        return
    pairs = [name.rsplit(".", 1) for name in args.dataset]
    chosen = spark.createDataFrame(pairs, "project_id string, dataset_id string") if pairs else None
    counts = usage_audit(spark, inputs.job_log, inputs.table_catalog, inputs.column_catalog,
                         args.output_dir, checks=args.check, as_of=args.as_of,
                         discount=args.discount,
                         locations=args.location or DEFAULT_LOCATIONS, datasets=chosen)
    for row in counts.collect():
        print(f"{row.report}\t{row.rows}")


if __name__ == "__main__":
    main()
