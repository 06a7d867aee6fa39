"""Command line: run the report from raw files, or any query over a table folder.

    python -m orderlens report --orders data/input/pedidos \\
        --payments data/input/pagamentos --output data/output/relatorio --year 2025

    python -m orderlens query daily_summary --data /data/store --output /data/out/daily

The session comes from ``SparkSession.builder`` with the settings of
``orderlens.settings`` unless ``--no-cluster-settings`` is given; spark-submit
options still take precedence for anything they set.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderlens.plans import analytics, batches, ingest, models, reports
from orderlens.plans.files import report_from_files
from orderlens.settings import configure

# Modules whose public functions take (spark, table folder) and return a DataFrame.
QUERY_MODULES = (reports, analytics, batches, ingest, models)


def find_query(name: str):
    """The query function called ``name`` in the table-folder query modules."""
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        # Only functions defined in the module itself, not names it imports.
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="declined, non-fraud payments on orders of one year, as sorted Parquet")
    rep.add_argument("--orders", required=True, help="folder of ';'-separated order CSV files (*.csv.gz)")
    rep.add_argument("--payments", required=True, help="folder of payment JSON Lines files (*.json.gz)")
    rep.add_argument("--output", required=True, help="Parquet output folder, replaced by each run")
    rep.add_argument("--year", type=int, default=2025)
    rep.add_argument("--with-total", action="store_true", help="append VALOR_TOTAL (unit price x quantity)")
    rep.add_argument("--sep", default=";", help="separator of the order files")
    rep.add_argument("--no-header", action="store_true", help="the order files have no header line")
    rep.add_argument("--no-cluster-settings", action="store_true")
    qry = sub.add_parser("query", help="run one query over a folder of Parquet tables and write its result")
    qry.add_argument("name", help="query name, e.g. daily_summary or payment_status_history")
    qry.add_argument("--data", required=True, help="folder holding pedidos.parquet, pagamentos.parquet, ...")
    qry.add_argument("--output", required=True, help="Parquet output folder, replaced by each run")
    qry.add_argument("--no-cluster-settings", action="store_true")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("orderlens-report")
    if not args.no_cluster_settings:
        builder = configure(builder)
    spark = builder.getOrCreate()
    if args.command == "report":
        report = report_from_files(
            spark,
            args.orders,
            args.payments,
            args.output,
            args.year,
            args.with_total,
            header=not args.no_header,
            sep=args.sep,
        )
        print(f"{report.count()} report rows written to {args.output}")
        return 0
    result = find_query(args.name)(spark, args.data)
    result.write.mode("overwrite").parquet(args.output)
    print(f"{args.name} written to {args.output}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
