"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from tillhouse.functions.dates import as_day
from tillhouse.models import queries as models
from tillhouse.plans.quality import QualityGateError, enforce
from tillhouse.reports import queries as reports
from tillhouse.session import build_session
from tillhouse.sources.csv_exports import MalformedExportError, open_csv_exports
from tillhouse.sources.exports import Exports
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.batches import Inbox
from tillhouse.warehouse import (
    ad_hoc,
    curation,
    deliveries,
    loading,
    repairs,
    runs,
    supervision,
)
from tillhouse.warehouse.store import Warehouse

log = logging.getLogger(__name__)

EXIT_QUALITY_GATE_FAILED = 3
EXIT_MALFORMED_EXPORT = 4
_PREVIEW_ROWS = 100

_STREAMING_JOBS = {
    "fact-load": loads.start_fact_load,
    "line-cleaning": loads.start_line_cleaning,
    "customer-history": loads.start_customer_history,
    "returns-mart": loads.start_returns_mart,
    "daily-orders": monitors.start_daily_orders,
    "line-match": monitors.start_line_match,
    "reject-monitor": monitors.start_reject_monitor,
}
_ANALYSIS_QUERIES = {
    name: query
    for module in (reports, models)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def _output_results(args: Namespace, results: Mapping[str, DataFrame]) -> None:
    """Write each result as Parquet under ``--output`` if set, otherwise print a preview."""
    for name, df in results.items():
        if args.output:
            df.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            df.show(_PREVIEW_ROWS, truncate=False)


def _load_exports(warehouse: Warehouse, args: Namespace) -> Exports:
    """Load the six source exports. CSV is extracted into raw tables first; Parquet is read in place."""
    if args.parquet:
        return Exports.from_parquet(warehouse.spark, args.sources)
    return curation.extract(warehouse, args.sources)


def _curate(warehouse: Warehouse, args: Namespace) -> None:
    """Clean the six sources and publish the dimensions and the quarantine."""
    curation.curate(
        warehouse, _load_exports(warehouse, args), free_form_dates=args.free_form_dates
    )
    _output_results(args, {"rejects": supervision.reject_report(warehouse)})


def _daily(warehouse: Warehouse, args: Namespace) -> None:
    """Load a day that has completed orders, rebuild the mart and apply the quality gate."""
    runs.run_daily(warehouse, args.day, month_only=args.month_only)


def _nightly(warehouse: Warehouse, args: Namespace) -> None:
    """Curate the night's sources, then make the daily run for a day."""
    options = {"free_form_dates": args.free_form_dates, "month_only": args.month_only}
    runs.run_night(warehouse, args.sources, args.day, **options)


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Replace one day of the fact, even if it has no orders any more."""
    _output_results(args, {"loaded": loading.load_day(warehouse, args.day)})


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load every day of a range into the fact."""
    loading.backfill(
        warehouse,
        args.first,
        args.last,
        resume=args.resume,
        days_per_step=args.days_per_step,
    )


def _mart(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the monthly mart, or only some of its months."""
    loading.refresh_mart(warehouse, args.months or None)


def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Curate, load a range of days, build the mart, check the fact and report the KPIs."""
    runs.rebuild(
        warehouse,
        args.sources,
        args.first,
        args.last,
        free_form_dates=args.free_form_dates,
    )
    _kpis(warehouse, args)


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Curate newer sources, reload the days that they change and repair shifted customer keys."""
    exports = _load_exports(warehouse, args)
    _output_results(
        args,
        {
            "reloaded_days": repairs.catch_up(
                warehouse, exports, free_form_dates=args.free_form_dates
            )
        },
    )
    _output_results(args, {"rekeyed_months": repairs.rekey_fact(warehouse)})


def _fix_orders(warehouse: Warehouse, args: Namespace) -> None:
    """Merge order_fixes_raw.csv into the staged orders, over any earlier fix, and reload the days it touches."""
    exports = open_csv_exports(warehouse.spark, args.sources, ["order_fixes"])
    options = {"free_form_dates": args.free_form_dates, "after_earlier": True}
    reloaded_days_df = repairs.apply_order_fixes(
        warehouse, exports["order_fixes"], **options
    )
    _output_results(args, {"reloaded_days": reloaded_days_df})


def _order_files(warehouse: Warehouse, args: Namespace) -> None:
    """Stage the partner files of orders that pass the check, and report the refused ones."""
    deliveries.stage_order_files(warehouse, warehouse.spark.read.parquet(args.files))
    _output_results(
        args, {"refused_files": deliveries.refused_order_files(warehouse).read()}
    )


def _gate(warehouse: Warehouse, args: Namespace) -> None:
    """Check the stored fact, and fail if any check does."""
    checks_df = materialize(supervision.gate_report(warehouse))
    _output_results(args, {"quality_gate": checks_df})
    enforce(checks_df.collect())


def _status(warehouse: Warehouse, args: Namespace) -> None:
    """Report the row count of each table and the days that need loading."""
    _output_results(args, {"row_counts": supervision.row_counts(warehouse)})
    if warehouse.has("audit_runs"):
        _output_results(
            args,
            {
                "days_to_load": supervision.load_status(warehouse)
                .filter("needs_load")
                .orderBy("ds")
            },
        )


def _kpis(warehouse: Warehouse, args: Namespace) -> None:
    """Report monthly revenue, return rate by category and average basket by segment."""
    _output_results(args, supervision.stored_kpis(warehouse))


def _analyse(warehouse: Warehouse, args: Namespace) -> None:
    """Compute reports and models from the stored tables."""
    for name in args.names:
        _output_results(
            args, {name: _ANALYSIS_QUERIES[name](warehouse.spark, warehouse.root)}
        )


def _score_returns(warehouse: Warehouse, args: Namespace) -> None:
    """Score the lines ordered from a day on with the saved return risk model, without fitting one."""
    scores_df = models.return_risk_model(
        warehouse.spark, warehouse.root, args.day, args.model, train=False
    )
    _output_results(args, {"return_risk": scores_df})


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Fold merged customer changes into the customer dimension, keeping its keys."""
    warehouse.dim_customer_scd.compact()


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run a file of SQL statements over the published tables."""
    results = ad_hoc.run_script(warehouse, args.script)
    _output_results(
        args,
        {
            f"statement_{index}": df
            for index, df in enumerate(results, start=1)
            if df.columns
        },
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Process the Parquet files that have arrived in an inbox since the job last ran."""
    _STREAMING_JOBS[args.job](
        warehouse, Inbox(args.inbox, args.files_per_batch, args.poll)
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument("warehouse", help="the root folder of the warehouse")
    common_args.add_argument(
        "--output", help="a new folder that receives the full results as Parquet"
    )

    csv_args = argparse.ArgumentParser(add_help=False)
    csv_args.add_argument("sources", help="the folder that holds <source>_raw.csv")
    csv_args.add_argument(
        "--free-form-dates",
        action="store_true",
        help="also accept dates such as 5 Jul 2024",
    )

    parquet_args = argparse.ArgumentParser(add_help=False)
    parquet_args.add_argument(
        "--parquet",
        action="store_true",
        help="read <source>_raw.parquet, which has a src_row",
    )

    day_args = argparse.ArgumentParser(add_help=False)
    day_args.add_argument("day", type=as_day, help="YYYY-MM-DD")

    date_range_args = argparse.ArgumentParser(add_help=False)
    date_range_args.add_argument("first", type=as_day, help="YYYY-MM-DD")
    date_range_args.add_argument("last", type=as_day, help="YYYY-MM-DD, included")

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            parents=[common_args, *parents],
            help=run.__doc__,
            description=run.__doc__,
        )
        command.set_defaults(run=run)
        return command

    add_command("curate", _curate, csv_args, parquet_args)
    for subparser in (
        add_command("daily", _daily, day_args),
        add_command("nightly", _nightly, csv_args, day_args),
    ):
        subparser.add_argument(
            "--month-only",
            action="store_true",
            help="refresh and check only the month of the day",
        )
    add_command("load", _load, day_args)
    backfill = add_command("backfill", _backfill, date_range_args)
    backfill.add_argument(
        "--resume", action="store_true", help="skip the days that have an audit row"
    )
    backfill.add_argument(
        "--days-per-step", type=int, help="store and audit this many days at a time"
    )
    add_command("mart", _mart).add_argument("months", nargs="*", help="YYYY-MM")
    add_command("rebuild", _rebuild, csv_args, date_range_args)
    add_command("catch-up", _catch_up, csv_args, parquet_args)
    add_command("fix-orders", _fix_orders, csv_args)
    add_command("order-files", _order_files).add_argument(
        "files", help="Parquet with file_id, file_name and content"
    )
    add_command("gate", _gate)
    add_command("status", _status)
    add_command("kpis", _kpis)
    report = add_command("report", _analyse)
    report.add_argument(
        "names",
        nargs="+",
        choices=_ANALYSIS_QUERIES,
        metavar="name",
        help="any of: %(choices)s",
    )
    add_command("score-returns", _score_returns, day_args).add_argument(
        "--model", help="a model kept outside the warehouse"
    )
    add_command("compact", _compact)
    add_command("sql", _sql).add_argument(
        "script", help="a file of statements separated by semicolons"
    )
    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "inbox", help="the folder in which files arrive under <source>/"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--poll", help="keep running and look for files this often, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Quality gate failures and malformed exports have distinct codes."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            args.run(Warehouse(spark, args.warehouse), args)
    except QualityGateError as exc:
        log.error("%s", exc)
        return EXIT_QUALITY_GATE_FAILED
    except MalformedExportError as exc:
        log.error("%s", exc)
        return EXIT_MALFORMED_EXPORT
    return 0
