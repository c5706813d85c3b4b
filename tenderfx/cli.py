"""The command line: one subcommand per batch job, one for streams and one for named queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tenderfx.catalog import STREAM_JOBS, get_named_queries, get_query_summary
from tenderfx.jobs import awards, country_values, ingest, rate_requests, rates
from tenderfx.jobs.current_tenders import CurrentTenders
from tenderfx.operators.cleaning import normalize_release_dates
from tenderfx.operators.quotes import STUDY_PERIOD, Period
from tenderfx.operators.rate_layouts import wide_to_long
from tenderfx.operators.selection import FURNITURE, Selection
from tenderfx.operators.stacking import NULL_VALUES
from tenderfx.plans.inputs import Inputs
from tenderfx.session import build_session
from tenderfx.sources.rate_files import (
    read_legend,
    read_long_rates,
    read_wide_rates,
    write_long_rates,
)
from tenderfx.sources.standard_lookups import (
    build_default_legend,
    build_default_ticker_map,
)
from tenderfx.sources.tables import write_table


def _build_selection(args: Namespace) -> Selection:
    return Selection(args.keywords, args.search_columns, args.min_usd, args.max_usd)


def _run_on_exports(job: Callable, spark: SparkSession, args: Namespace):
    legend = (
        read_legend(spark, args.legend) if args.legend else build_default_legend(spark)
    )
    options = _build_selection(args), args.null_cells, args.lenient_dates
    return job(spark, args.exports, args.rates, legend, args.out, *options)


def _tenders(data: Inputs, args: Namespace) -> DataFrame:
    return normalize_release_dates(data.tenders) if args.lenient_dates else data.tenders


def analyse_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Mean value per country, from a folder of CSV exports and a long rate file."""
    return _run_on_exports(country_values.analyse_exports, spark, args)


def report_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write all five report tables, from a folder of CSV exports and a long rate file."""
    return _run_on_exports(country_values.report_on_exports, spark, args)["means"]


def link_awards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set each delivered award beside its tender, with both values in US dollars."""
    data = Inputs(spark, args.data)
    selection = Selection(args.keywords)
    return awards.link_awards(
        data.deliveries, data.legend, data.rates, args.out, selection
    )


def stack_exports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Stack a folder of CSV exports into one Parquet table."""
    return ingest.ingest_exports(spark, args.exports, args.out, args.null_cells)


def load_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the deliveries that are new since the last run to a stacked table."""
    loader = ingest.ExportLoader(spark, args.out)
    loader.load(Inputs(spark, args.data).deliveries)
    return loader.ledger()


def update_current(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge newly loaded tenders into the table of each process's latest release."""
    current = CurrentTenders(spark, args.out)
    current.catch_up(Inputs(spark, args.data).tenders)
    return current.read()


def monthly_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write monthly mean rates to OUT_long and OUT_wide."""
    data = Inputs(spark, args.data)
    period = Period(args.start, args.end)
    job = rates.rates_from_downloads if args.from_downloads else rates.rates_from_quotes
    quotes = data.downloads if args.from_downloads else data.quotes
    ticker_map = (
        build_default_ticker_map(spark) if args.standard_tickers else data.ticker_map
    )
    return job(quotes, ticker_map, args.out, period, include_usd=not args.no_usd)


def sheet_to_long(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a wide rate file into OUT_long, the layout that the analysis reads."""
    write_long_rates(
        wide_to_long(read_wide_rates(spark, args.sheet)), f"{args.out}_long"
    )
    return read_long_rates(spark, f"{args.out}_long")


def request_rates(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rates that the matching tenders need, and answer them from the quote log."""
    data = Inputs(spark, args.data)
    request_file = f"{args.out}/requests"
    rate_requests.export_requests(
        _tenders(data, args), request_file, _build_selection(args)
    )
    answers = rate_requests.answer_requests(
        request_file, data.quotes, data.ticker_map, args.dest
    )
    return write_table(answers, f"{args.out}/answers")


def answer_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy a request file to OUT/answers, with each record's rate from the quote log."""
    data = Inputs(spark, args.data)
    return rate_requests.enrich_request_file(
        args.requests, data.quotes, data.ticker_map, f"{args.out}/answers", args.dest
    )


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write means, counts, summary and histogram for the stacked tenders at the stored rates."""
    data = Inputs(spark, args.data)
    return country_values.write_value_report(
        _tenders(data, args), data.legend, data.rates, args.out, _build_selection(args)
    )


def quotes_to_values(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the monthly rates and then the means per country, as one restartable run."""
    data = Inputs(spark, args.data)
    period = Period(args.start, args.end)
    tenders = _tenders(data, args)
    return country_values.quotes_to_values(
        tenders,
        data.legend,
        data.quotes,
        data.ticker_map,
        args.out,
        period,
        _build_selection(args),
    )


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query; the subcommand "list" shows them all."""
    result = get_named_queries()[args.name](spark, args.data)
    return write_table(result, f"{args.out}/{args.name}") if args.out else result


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job, going on from where it stopped in OUT."""
    start = STREAM_JOBS[args.name]
    return start(Inputs(spark, args.data), folder=args.out, every=args.every).result()


def _build_parser() -> ArgumentParser:
    data, exports, out, selection, period = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    exports.add_argument(
        "--exports", required=True, help="FOLDER or FOLDER/** with *main.csv"
    )
    exports.add_argument(
        "--null-cells", nargs="*", default=NULL_VALUES, help="read as missing"
    )
    out.add_argument("--out", required=True, help="where to write")
    selection.add_argument(
        "--keywords", nargs="*", default=FURNITURE.keywords, metavar="REGEX"
    )
    selection.add_argument("--search-columns", nargs="+", default=FURNITURE.columns)
    selection.add_argument(
        "--min-usd", type=float, default=FURNITURE.min_usd, help="exclusive"
    )
    selection.add_argument(
        "--max-usd", type=float, default=FURNITURE.max_usd, help="exclusive"
    )
    selection.add_argument(
        "--lenient-dates", action="store_true", help="allow 2021/03/01 10.30.00"
    )
    period.add_argument("--start", type=date.fromisoformat, default=STUDY_PERIOD.start)
    period.add_argument(
        "--end",
        type=date.fromisoformat,
        default=date.today(),
        help="exclusive; today by default",
    )

    parser = ArgumentParser(
        prog="tenderfx", description="Analyse tenders in many currencies."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Show the named queries.")

    def command(run, *shared: ArgumentParser) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, parents=shared, help=run.__doc__)
        added.set_defaults(run=run)
        return added

    for run in (analyse_exports, report_exports):
        added = command(run, exports, out, selection)
        added.add_argument(
            "--rates", required=True, help="CSV: date,currency,rate_units_per_usd"
        )
        added.add_argument(
            "--legend", help="CSV: source_file,country; else the known publishers"
        )
    linking = command(link_awards, data, out)
    linking.add_argument(
        "--keywords", nargs="*", default=FURNITURE.keywords, metavar="REGEX"
    )
    answering = command(answer_requests, data, out)
    answering.add_argument(
        "--requests", required=True, help="CSV: tender_value_currency,month,..."
    )
    answering.add_argument("--dest", default="EUR")
    command(stack_exports, exports, out)
    command(load_deliveries, data, out)
    command(update_current, data, out)
    monthly = command(monthly_rates, data, out, period)
    monthly.add_argument("--no-usd", action="store_true", help="do not add USD at 1.0")
    monthly.add_argument(
        "--from-downloads", action="store_true", help="read quote_panels"
    )
    monthly.add_argument(
        "--standard-tickers", action="store_true", help="need no ticker_map"
    )
    sheet = command(sheet_to_long, out)
    sheet.add_argument(
        "--sheet", required=True, help="CSV: date, then one column per currency"
    )
    command(request_rates, data, out, selection).add_argument("--dest", default="EUR")
    command(report, data, out, selection)
    command(quotes_to_values, data, out, period, selection)
    streamed = command(stream, data, out)
    streamed.add_argument("name", choices=STREAM_JOBS)
    streamed.add_argument(
        "--every", help='keep running, at an interval such as "5 minutes"'
    )
    named = command(query, data)
    named.add_argument("name", choices=get_named_queries(), metavar="NAME")
    named.add_argument("--out", help="write the result to OUT/NAME as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_named_queries().items():
            print(f"{name}: {get_query_summary(function)}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tenderfx").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args).show()
