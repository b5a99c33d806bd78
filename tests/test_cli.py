import shutil

import pytest

from tests.builders import values
from tests.comparing import assert_same_rows, run_duckdb_query
from tickloom.cli import main
from tickloom.plans import streams_sql
from tickloom.sources import csv_files
from tickloom.sources.store import Store
from tickloom.sources.tables import read_table

# Maps each command to its command-specific options and an output table it must populate.
COMMANDS = {
    "build-bars": ("", "tick_bars"),
    "refresh-contracts": ("--files {files}/contracts --exchange NFO", "contracts"),
    "load-scrips": ("--file {files}/scrips --as-of 2024-03-27", "live_scrips"),
    "resolve-requests": ("", "resolved_requests"),
    "ingest-candles": ("", "candles"),
    "write-calendar": ("--run-date 2024-03-27", "trading_calendar"),
    "export-orders": ("", "order_history"),
    "split-positions": ("", "positions"),
    "report-funds": ("", "cash_positions"),
    "refresh-indicators": ("", "indicators"),
    "replay-strategy": ("--run-date 2024-03-27", "strategy_orders"),
    "log-trades": ("--run-date 2024-03-27", "trade_events"),
    "fit-range-forecast": ("--test-from 2024-03-22", "range_forecast_errors"),
    "fit-stop-out-model": ("--run-date 2024-03-27", "stop_out_losses"),
    "learn-regimes": ("", "regime_centres"),
    "live-bars": ("--catch-up --source {data}/ticks.*", "live_bars"),
    "live-finished-bars": ("--catch-up --source {data}/ticks.*", "finished_bars"),
    "live-prices": ("--catch-up --source {data}/ticks.*", "last_prices"),
    "live-atm-changes": ("--catch-up --source {data}/ticks.*", "atm_changes"),
    "live-indicators": ("--catch-up --source {data}/minute_bars.*", "live_indicators"),
    "live-quotes": ("--catch-up --source {data}/feed_messages.*", "quotes"),
    "live-quote-book": ("--catch-up --source {data}/feed_messages.*", "quote_book"),
    "live-silences": ("--finish --source {data}/ticks.*", "feed_silences"),
    "live-crosscheck": (
        "--catch-up --source {data}/feed_messages.* --ticks {data}/ticks.*",
        "feed_crosscheck",
    ),
    "live-order-changes": (
        "--finish --max-delay 60 --source {data}/order_book.*",
        "order_changes",
    ),
}


@pytest.fixture(scope="module")
def rows_written(spark, small_data, tmp_path_factory, run_side_by_side):
    csv_dir = tmp_path_factory.mktemp("files")
    csv_files.write_contract_files(
        read_table(spark, small_data, "contract_master"), f"{csv_dir}/contracts"
    )
    csv_files.write_scrip_file(
        read_table(spark, small_data, "scrip_master"), f"{csv_dir}/scrips"
    )

    def run_command(name):
        (options, table_name), store = COMMANDS[name], Store.scratch(spark)
        main(
            [
                name,
                "--data",
                small_data,
                "--store",
                store.root,
                *options.format(files=csv_dir, data=small_data).split(),
            ]
        )
        return store.table(table_name).read().count()

    return run_side_by_side(run_command)


@pytest.mark.parametrize("name", COMMANDS)
def test_command_populates_output_table(rows_written, name):
    assert rows_written[name].result() > 0


def test_lists_queries_and_writes_query_output(spark, small_data, tmp_path, capsys):
    main(["list"])
    assert "supertrend" in capsys.readouterr().out
    output_path = str(tmp_path / "calendar")
    main(
        [
            "query",
            "trading_calendar",
            "--data",
            small_data,
            "--run-date",
            "2024-03-02",
            "--output",
            output_path,
        ]
    )
    assert (
        str(values(spark.read.parquet(output_path), "session_date")[-1]) == "2024-03-02"
    )


def test_jobs_read_upstream_outputs_from_store(spark, store, small_data, tmp_path):
    (tmp_path / "list.csv").write_text("NIFTY,1\n")
    path_args = ["--data", small_data, "--store", store.root]
    main(["set-up-session", *path_args, "--watchlist", str(tmp_path / "list.csv")])
    main(["load-history", *path_args, "--run-date", "2024-03-27", "--days", "0"])
    assert store.table("history_bars", "session_date").partitions() == ["2024-03-27"]
    with pytest.raises(SystemExit):
        main(["load-history", *path_args])
    main(["archive-bars", *path_args, "--buckets", "3"])
    main(["chart-archive", *path_args, "--since", "2024-03-27"])
    assert {
        str(ts.date()) for ts in values(store.table("archive_chart").read(), "ts")
    } == {"2024-03-27"}


def test_live_strategy_runs_to_end_of_stream(spark, store, small_data, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{small_data}/ticks.parquet", tmp_path / "inbox")
    path_args = [
        "--data",
        small_data,
        "--store",
        store.root,
        "--source",
        str(tmp_path / "inbox"),
    ]
    main(
        [
            "live-strategy",
            *path_args,
            "--run-date",
            "2024-03-27",
            "--band-period",
            "20",
            "--finish",
        ]
    )
    orders = spark.read.parquet(store.path("live_strategy_orders")).drop("session_date")
    assert_same_rows(
        orders.toArrow(), run_duckdb_query(streams_sql.LIVE_STRATEGY_STREAM, small_data)
    )
    main(["report-positions", "--store", store.root])
    assert store.table("live_strategy_positions").read().isEmpty()
