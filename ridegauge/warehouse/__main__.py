"""Run a named report or a SQL statement against an existing warehouse."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from ridegauge.runtime import build_session, clone_session
from ridegauge.warehouse import catalog, reports


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("ridegauge.warehouse", description=__doc__)
    parser.add_argument("folder", help="the sql_warehouse that sql_report_run stored")
    parser.add_argument(
        "query", help=f"SQL, or one of {', '.join(reports.CONTROL_COLUMNS)}"
    )
    parser.add_argument(
        "--as-of", type=datetime.fromisoformat, help="end of trailing windows"
    )
    parser.add_argument(
        "--save", help="new folder for the result as Parquet, if not shown"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)

    spark = clone_session(build_session(args.master))
    catalog.open_warehouse(spark, args.folder, args.as_of)
    if args.query in reports.CONTROL_COLUMNS:
        result = reports.run_report(spark, args.query, args.as_of)
    else:
        result = spark.sql(args.query)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
