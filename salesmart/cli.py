"""Command line: run the warehouse jobs from ``spark-submit`` or ``python -m``.

    python -m salesmart.cli refresh --sources DIR --warehouse DIR --landing DIR [--merge]
    python -m salesmart.cli incremental --sources DIR --warehouse DIR
    python -m salesmart.cli build --sources DIR --out DIR
    python -m salesmart.cli job NAME --sources DIR [--out DIR]

``refresh`` appends (or with ``--merge`` merges) the five warehouse tables
and prints their row counts and key sums. ``incremental`` adds the fact rows
of invoices above the recorded mark. ``build`` writes the five built tables
as Parquet without loading them. ``job`` runs any job of
:mod:`salesmart.plans.jobs` and writes its result as Parquet, or shows it.
All folders may be on any storage Spark can reach.
"""

from __future__ import annotations

import argparse

from salesmart.plans import jobs
from salesmart.plans.incremental import incremental_fact_load
from salesmart.plans.merge import refresh_warehouse_merge
from salesmart.plans.refresh import refresh_warehouse
from salesmart.plans.star_schema import build_star_schema
from salesmart.session import build_session
from salesmart.sinks.logged import LoggedWarehouse
from salesmart.sinks.warehouse import warehouse_summary
from salesmart.sources.tables import read_sources


def job_names() -> list[str]:
    """The jobs ``job NAME`` accepts: the public functions defined in :mod:`salesmart.plans.jobs`."""
    return sorted(name for name, value in vars(jobs).items()
                  if callable(value) and not name.startswith("_")
                  and getattr(value, "__module__", None) == jobs.__name__)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="salesmart")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load the five warehouse tables")
    refresh.add_argument("--sources", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--landing", required=True, help="a new folder for the landed copy")
    refresh.add_argument("--merge", action="store_true", help="merge instead of appending")
    refresh.add_argument("--live", action="store_true", help="the sources grow while they are read")
    incremental = sub.add_parser("incremental", help="add the fact rows of new invoices")
    incremental.add_argument("--sources", required=True)
    incremental.add_argument("--warehouse", required=True)
    build = sub.add_parser("build", help="write the five built tables without loading")
    build.add_argument("--sources", required=True)
    build.add_argument("--out", required=True)
    job = sub.add_parser("job", help="run one job of salesmart.plans.jobs")
    job.add_argument("name", choices=job_names(), metavar="NAME")
    job.add_argument("--sources", required=True)
    job.add_argument("--out")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "refresh":
        src = read_sources(spark, args.sources)
        warehouse = LoggedWarehouse(spark, args.warehouse)
        load = refresh_warehouse_merge if args.merge else refresh_warehouse
        load(src, warehouse, landing=args.landing, live=args.live)
        warehouse_summary(warehouse).show(truncate=False)
    elif args.command == "incremental":
        mark = incremental_fact_load(read_sources(spark, args.sources),
                                     LoggedWarehouse(spark, args.warehouse))
        print(f"loaded invoices up to id {mark}")
    elif args.command == "build":
        for name, df in build_star_schema(read_sources(spark, args.sources)).items():
            df.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/{name}")
    else:
        result = getattr(jobs, args.name)(spark, args.sources)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
