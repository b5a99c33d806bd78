"""Run a query, a batch job or a streaming job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import date_of
from tickloom.jobs import (
    back_office,
    contract_lists,
    indicator_store,
    strategy_runs,
    trading_day,
    vendor_candles,
)
from tickloom.jobs.bar_archive import BarArchive
from tickloom.models import range_forecast, regimes, stop_out
from tickloom.operators.bars import daily_bars
from tickloom.operators.lookups import filter_by_kind
from tickloom.plans.catalog import all_queries
from tickloom.session import build_session
from tickloom.sources.csv_files import read_watchlist
from tickloom.sources.scratch import workspace
from tickloom.sources.store import Store
from tickloom.sources.tables import Inputs, read_stream
from tickloom.strategy import universe
from tickloom.strategy.backtest import Backtest
from tickloom.strategy.settings import DEFAULT_SETTINGS_FILE, HISTORY_DAYS, Settings
from tickloom.streaming.crosscheck import FeedCrosscheck
from tickloom.streaming.feed import FeedDecoder, QuoteBook
from tickloom.streaming.finished_bars import FinishedBars
from tickloom.streaming.indicators import LiveIndicators
from tickloom.streaming.job import StreamJob
from tickloom.streaming.orders import OrderChanges
from tickloom.streaming.reorder import ReorderedJob
from tickloom.streaming.silences import FeedGapDetector
from tickloom.streaming.strategy import (
    IntrabarStrategy,
    LiveStrategy,
    read_open_positions,
)
from tickloom.streaming.ticks import AtmChanges, LastPrices, LiveBars
from tickloom.streaming.windows import WindowLogJob

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function as a CLI subcommand. Its parameters after ``inputs`` and ``store`` become options."""
    JOBS[function.__name__.replace("_", "-")] = function
    return function


def _with_max_delay(max_delay: int, ordered_job: StreamJob) -> StreamJob:
    """Wrap a job that requires ordered input to accept files up to ``max_delay`` seconds out of order, if nonzero."""
    return ReorderedJob(ordered_job, max_delay) if max_delay else ordered_job


def _get_subscriptions(inputs: Inputs) -> DataFrame:
    return universe.filter_tradable(
        universe.validate_watchlist(inputs["watchlist"], inputs["instruments"])
    )


@job
def set_up_session(inputs: Inputs, store: Store, watchlist: str) -> DataFrame:
    """Write the day's subscriptions from a watchlist CSV file."""
    return trading_day.set_up_session(
        read_watchlist(inputs.spark, watchlist), inputs["instruments"], store
    )


@job
def load_history(
    inputs: Inputs, store: Store, run_date: date, days: int = HISTORY_DAYS
) -> DataFrame:
    """Load recent minute bars for the stored subscriptions."""
    return trading_day.load_history(
        inputs["minute_bars"], trading_day.subscriptions(store), store, run_date, days
    )


@job
def archive_bars(inputs: Inputs, store: Store, buckets: int | None = None) -> DataFrame:
    """Add a batch of minute bars to the bucketed bar archive."""
    return BarArchive(store, buckets=buckets).add(inputs["minute_bars"]).bars()


@job
def chart_archive(inputs: Inputs, store: Store, since: date = date.min) -> DataFrame:
    """Compute and write the standard indicators for archived bars since the given date."""
    chart = (
        BarArchive(store)
        .series(complete_only=True, since=since)
        .compute(*indicator_store.standard_indicators())
    )
    return store.table("archive_chart").replace(chart.rows).read()


@job
def build_bars(inputs: Inputs, store: Store) -> DataFrame:
    """Build minute bars from recorded ticks."""
    return trading_day.store_tick_bars(inputs["ticks"], inputs["instruments"], store)


@job
def merge_series(inputs: Inputs, store: Store, run_date: date) -> DataFrame:
    """Merge historical and live bars into one series per stored subscription."""
    return trading_day.merge_series(
        inputs, trading_day.subscriptions(store), store, run_date
    )


@job
def refresh_contracts(
    inputs: Inputs, store: Store, files: str, exchange: str | None = None
) -> DataFrame:
    """Reload the order broker's contract files for one exchange or all exchanges."""
    return contract_lists.refresh_contract_master(
        files, store, [exchange] if exchange else None
    )


@job
def load_scrips(inputs: Inputs, store: Store, file: str, as_of: date) -> DataFrame:
    """Reload the vendor's scrip file, keeping instruments that are tradable as of the given date."""
    return contract_lists.load_scrip_master(file, store, as_of)


@job
def resolve_requests(inputs: Inputs, store: Store) -> DataFrame:
    """Resolve queued requests to feed tokens."""
    return contract_lists.resolve_requests(
        filter_by_kind(inputs["lookup_requests"], "resolve"),
        inputs["instruments"],
        store,
    )


@job
def ingest_candles(inputs: Inputs, store: Store) -> DataFrame:
    """Upsert a batch of raw vendor candles."""
    return vendor_candles.ingest_candles(inputs["raw_candles"], store)


@job
def write_calendar(inputs: Inputs, store: Store, run_date: date) -> DataFrame:
    """Derive the trading calendar."""
    return vendor_candles.write_calendar(inputs["raw_candles"], store, run_date)


@job
def export_orders(inputs: Inputs, store: Store) -> DataFrame:
    """Upsert a batch of order-book polls into the order history."""
    return back_office.export_order_history(inputs["order_book"], store)


@job
def split_positions(inputs: Inputs, store: Store) -> DataFrame:
    """Write each account's open and closed positions."""
    return back_office.split_positions(inputs["account_responses"], store)


@job
def report_funds(inputs: Inputs, store: Store) -> DataFrame:
    """Write the accounts' cash positions."""
    return back_office.report_funds(inputs["account_responses"], store)


@job
def refresh_indicators(
    inputs: Inputs, store: Store, since: date | None = None
) -> DataFrame:
    """Update the indicator table from all bars, or only from bars since the given date."""
    bars = inputs["minute_bars"]
    return indicator_store.refresh_indicators(
        bars.filter(date_of() >= since) if since else bars, store
    )


@job
def replay_strategy(
    inputs: Inputs, store: Store, run_date: date, settings: str | None = None
) -> DataFrame:
    """Backtest the strategy with settings from a name,value CSV file and write the resulting orders."""
    return strategy_runs.replay_strategy(
        inputs.folder, store, run_date, settings or DEFAULT_SETTINGS_FILE
    )


@job
def queue_orders(
    inputs: Inputs,
    store: Store,
    account: str,
    run_date: date,
    orders: str = "strategy_orders",
) -> DataFrame:
    """Convert one day of orders from a stored table into broker messages for an account."""
    return strategy_runs.queue_orders(store, account, run_date, orders)


@job
def log_trades(
    inputs: Inputs, store: Store, run_date: date, settings: str | None = None
) -> DataFrame:
    """Write the strategy's audit trail."""
    strategy_settings = Settings.from_csv(settings or DEFAULT_SETTINGS_FILE)
    return strategy_runs.write_event_log(
        Backtest.prepare(inputs, run_date), store, strategy_settings
    )


@job
def fit_range_forecast(inputs: Inputs, store: Store, test_from: date) -> DataFrame:
    """Fit and save the bar range forecasting model."""
    return range_forecast.forecast_ranges(inputs["minute_bars"], store, test_from)


@job
def fit_stop_out_model(inputs: Inputs, store: Store, run_date: date) -> DataFrame:
    """Fit and save the model that predicts stop-outs."""
    return stop_out.estimate_stop_outs(
        stop_out.build_examples(Backtest.prepare(inputs, run_date), run_date), store
    )


@job
def learn_regimes(inputs: Inputs, store: Store) -> DataFrame:
    """Cluster each instrument's trading days into market regimes."""
    return regimes.learn_regimes(daily_bars(inputs["minute_bars"]), store)


@job
def live_strategy(
    inputs: Inputs,
    store: Store,
    run_date: date,
    band_period: int = Settings.band_period,
    band_multiplier: float = Settings.band_multiplier,
    strike_deviation: int = Settings.strike_deviation,
    intrabar: bool = False,
    ticks_from: date | None = None,
    max_delay: int = 0,
) -> StreamJob:
    """Run the strategy on the tick stream, at bar close or intrabar. Earlier days' ticks can be used for warm-up."""
    settings = Settings(band_period, band_multiplier, strike_deviation)
    strategy_cls = IntrabarStrategy if intrabar else LiveStrategy
    return _with_max_delay(
        max_delay, strategy_cls(store, inputs, run_date, settings, ticks_from)
    )


@job
def report_positions(inputs: Inputs, store: Store, intrabar: bool = False) -> DataFrame:
    """Write the live strategy's open positions. Can be used while the strategy is running."""
    name = (IntrabarStrategy if intrabar else LiveStrategy).name
    return (
        store.table(f"{name}_positions")
        .replace(read_open_positions(store, name))
        .read()
    )


@job
def live_silences(
    inputs: Inputs, store: Store, longest: int = 180, max_delay: int = 120
) -> StreamJob:
    """Log gaps in the tick feed for futures on the watchlist."""
    return FeedGapDetector(store, _get_subscriptions(inputs), longest, max_delay)


@job
def live_crosscheck(inputs: Inputs, store: Store, ticks: str) -> StreamJob:
    """Reconcile prices in the feed message stream against a tick stream read from a second directory."""
    tick_stream = read_stream(inputs.spark, ticks, "ticks")
    return FeedCrosscheck(
        store, tick_stream, inputs["instruments"], inputs["contract_master"]
    )


@job
def live_bars(inputs: Inputs, store: Store) -> StreamJob:
    """Aggregate the tick stream into continuously updated minute bars."""
    return LiveBars(store, inputs["instruments"])


@job
def live_finished_bars(inputs: Inputs, store: Store, max_delay: int = 0) -> StreamJob:
    """Append each minute bar once it is finalized."""
    return FinishedBars(store, inputs["instruments"], max_delay)


@job
def live_prices(inputs: Inputs, store: Store) -> StreamJob:
    """Maintain the latest price per instrument from the tick stream."""
    return LastPrices(store, inputs["instruments"])


@job
def live_atm_changes(inputs: Inputs, store: Store, max_delay: int = 0) -> StreamJob:
    """Log changes in the at-the-money strike from the tick stream."""
    return _with_max_delay(
        max_delay,
        AtmChanges(store, _get_subscriptions(inputs), inputs["contract_master"]),
    )


@job
def live_indicators(inputs: Inputs, store: Store, max_delay: int = 0) -> StreamJob:
    """Compute indicators incrementally from the stream of finalized minute bars."""
    return _with_max_delay(max_delay, LiveIndicators(store))


@job
def live_quotes(inputs: Inputs, store: Store) -> StreamJob:
    """Decode and route the stream of feed messages."""
    return FeedDecoder(store)


@job
def live_quote_book(inputs: Inputs, store: Store) -> StreamJob:
    """Maintain full quotes from the stream of feed messages."""
    return QuoteBook(store)


@job
def live_order_changes(
    inputs: Inputs, store: Store, max_delay: int = 0, idle_days: int = 30
) -> StreamJob:
    """Log order changes from the stream of order-book polls, evicting state for orders long absent from the book."""
    return _with_max_delay(max_delay, OrderChanges(store, idle_days))


def _get_job_parameters(function: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(function).parameters.values())[2:]


def _add_job_arguments(subparser: argparse.ArgumentParser, function: Callable) -> None:
    subparser.add_argument("--data", default=".", help="folder of the input tables")
    subparser.add_argument("--store", required=True, help="folder of the result tables")
    for parameter in _get_job_parameters(function):
        flag = f"--{parameter.name.replace('_', '-')}"
        param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
        if param_type is bool:
            subparser.add_argument(flag, action="store_true")
        else:
            parse = date.fromisoformat if param_type is date else param_type
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag, type=parse, default=parameter.default, required=required
            )
    if inspect.signature(function).return_annotation is StreamJob:
        subparser.add_argument(
            "--source",
            required=True,
            help="folder in which the stream's Parquet files arrive",
        )
        subparser.add_argument(
            "--files-per-batch",
            type=int,
            help="work off a backlog in batches of this many files",
        )
        stop_group = subparser.add_mutually_exclusive_group()
        stop_group.add_argument(
            "--catch-up",
            action="store_true",
            help="stop once the files at hand are processed",
        )
        stop_group.add_argument(
            "--finish",
            action="store_true",
            help="catch up, then treat the stream as ended",
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    query_parser = subparsers.add_parser("query", help="Run a ready-made query.")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("--data", default=".", help="folder of the input tables")
    query_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="for the queries that depend on the trading day",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    for name, function in JOBS.items():
        _add_job_arguments(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    return parser


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = all_queries()[options.name]
    use_run_date = (
        options.run_date and "run_date" in inspect.signature(query).parameters
    )
    result = query(
        spark, options.data, **({"run_date": options.run_date} if use_run_date else {})
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _run_stream(
    stream_job: StreamJob, stream: DataFrame, options: argparse.Namespace
) -> None:
    if options.finish:
        stream_job.catch_up(stream).end_input()
    if options.finish or options.catch_up:
        stream_job.catch_up(stream)
        if isinstance(stream_job, WindowLogJob):
            stream_job.store.table(f"{stream_job.name}_dropped").replace(
                stream_job.dropped()
            )
    else:
        stream_job.run(stream)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    function = JOBS[options.command]
    job_kwargs = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_job_parameters(function)
    }
    result = function(
        Inputs(spark, options.data, checked=True),
        Store(spark, options.store),
        **job_kwargs,
    )
    if isinstance(result, StreamJob):
        _run_stream(
            result,
            read_stream(spark, options.source, result.source, options.files_per_batch),
            options,
        )


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
        return
    spark = build_session()
    run = _run_query if options.command == "query" else _run_job
    with workspace(spark):
        run(spark, options)
