"""Test the tables that batch jobs write to the store and how the jobs behave on reruns."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    bar,
    instrument,
    random_bars,
    read_stored_values,
    table,
    tick,
    values,
)
from tests.comparing import assert_same_rows, run_duckdb_query
from tickloom.functions.clock import date_of
from tickloom.jobs import (
    back_office,
    contract_lists,
    strategy_runs,
    trading_day,
    vendor_candles,
)
from tickloom.jobs.indicator_store import refresh_indicators
from tickloom.operators import indicators as ta
from tickloom.operators.series import with_indicators
from tickloom.plans import RUN_DATE, accounts_sql, bars_sql, strategy_sql
from tickloom.sources import csv_files
from tickloom.sources.schemas import SchemaError
from tickloom.sources.tables import Inputs, read_table
from tickloom.strategy import universe
from tickloom.strategy.backtest import Backtest


def test_session_setup_and_history_load_report_skipped_symbols(spark, store):
    lines = [
        ("RELIANCE", "0"),
        ("", "1"),
        ("RELIANCE", "2.0"),
        ("QUIET", "1"),
        ("NOLOTS", "two"),
        ("UNLISTED", "1"),
    ]
    watchlist = table(
        spark,
        "watchlist",
        [dict(line_no=n, symbol=s, lots=lots) for n, (s, lots) in enumerate(lines)],
    )
    instruments = [
        instrument(token, name)
        for token, name in enumerate(["RELIANCE", "QUIET", "NOLOTS"], 1)
    ]
    trading_day.set_up_session(
        watchlist, table(spark, "instruments", instruments), store
    )
    assert read_stored_values(store, "subscriptions", "symbol", "lots") == [
        ("QUIET", 1),
        ("RELIANCE", 2),
    ]
    assert read_stored_values(store, "skipped_symbols", "symbol", "status") == [
        ("NOLOTS", "bad_lots"),
        ("UNLISTED", "no_future"),
    ]

    times = [
        "2024-03-25 09:14",
        "2024-03-25 09:15",
        "2024-03-26 23:00",
        "15:29",
        "15:30",
        "2024-03-28 09:15",
    ]
    bars = table(
        spark, "minute_bars", [bar(ts, volume=i) for i, ts in enumerate(times)] * 2
    )
    subscriptions = trading_day.subscriptions(store)
    assert values(
        trading_day.load_history(bars, subscriptions, store, RUN_DATE, days=2).read(),
        "volume",
    ) == [1, 2, 3]
    overlapping = trading_day.load_history(
        bars, subscriptions, store, date(2024, 3, 28), days=1
    )
    assert values(overlapping.read(), "volume") == [1, 2, 3, 4, 5]
    assert read_stored_values(store, "symbols_without_history", "symbol") == ["QUIET"]
    with pytest.raises(SchemaError, match="close should be double but is string"):
        trading_day.load_history(
            bars.withColumn("close", lit("1")), subscriptions, store, RUN_DATE
        )


def test_ticks_are_aggregated_into_bars_or_counted_as_dropped(spark, store):
    valid = [
        tick(1, "09:15:30", 10.0),
        tick(2, "09:15:40", 12.0),
        tick(9, "09:15:01", 1.15, received="10:00"),
    ]
    invalid = [
        tick(3, "09:16", None),
        tick(4, None, 5.0, "09:16"),
        tick(5, "09:14:59", 5.0, "09:16"),
    ]
    ticks = table(
        spark, "ticks", valid + invalid + [tick(6, "09:16", 5.0, token=99)] * 2
    )
    for _ in range(2):
        bars = trading_day.store_tick_bars(
            ticks, table(spark, "instruments", [instrument(1, "A")]), store
        )
    assert values(bars, "open", "high", "low", "close", "volume") == [
        (10.0, 12.0, 1.1, 1.1, 0)
    ]
    drop_counts = dict(
        read_stored_values(store, "dropped_ticks", "drop_reason", "n_ticks")
    )
    assert drop_counts == {
        "before_open": 1,
        "no_price": 1,
        "no_time": 1,
        "unknown_token": 2,
    }


@pytest.mark.parametrize("loads", ["121", "212"])
def test_reloading_one_day_preserves_other_days(spark, store, loads):
    future_dated = [
        tick(2, "2024-03-28 00:00:01", 2.0, "23:59:59"),
        tick(3, "2024-03-28 09:15:30", 3.0, "23:59:59"),
    ]
    ticks_by_day = {
        "1": [tick(1, "09:15", 1.0), *future_dated],
        "2": [
            tick(4 + minute, f"2024-03-28 09:{15 + minute}", 4.0 + minute)
            for minute in range(4)
        ],
    }
    instruments = table(spark, "instruments", [instrument(1, "A")])
    for day in loads:
        bars = trading_day.store_tick_bars(
            table(spark, "ticks", ticks_by_day[day]), instruments, store
        )
    assert values(bars, "open", "close") == [
        (1, 1),
        (2, 2),
        (3, 4),
        (5, 5),
        (6, 6),
        (7, 7),
    ]


def test_small_order_upsert_does_not_rewrite_existing_files(spark, store, medium_data):
    polls = read_table(spark, medium_data, "order_book")
    initial_files = set(back_office.export_order_history(polls, store).inputFiles())
    updated_row = {**polls.first().asDict(), "row_id": 10**12, "remarks": "changed"}
    history = back_office.export_order_history(
        table(spark, "order_book", [updated_row]), store
    )
    assert values(history.filter("order_tag = 'changed'"), "oms_order_id") == [
        updated_row["nstordno"]
    ]
    assert (
        initial_files < set(history.inputFiles())
        and len(history.inputFiles()) == len(initial_files) + 1
    )


def test_merging_live_bars_twice_does_not_double_count_volume(spark, store, small_data):
    inputs = Inputs(spark, small_data)
    subscriptions = universe.filter_tradable(
        trading_day.set_up_session(inputs["watchlist"], inputs["instruments"], store)
    )
    trading_day.upsert_series(
        universe.build_subscribed_live_bars(
            inputs["ticks"].filter("seq % 7 = 0"), subscriptions
        ),
        "live",
        store,
    )
    for _ in range(2):
        series = trading_day.merge_series(inputs, subscriptions, store, RUN_DATE)
    assert_same_rows(
        series.toArrow(), run_duckdb_query(strategy_sql.MERGE_HISTORY_LIVE, small_data)
    )


def test_refreshing_one_exchange_preserves_other_exchanges(spark, store, tmp_path):
    def refresh(directory, rows, exchanges=None):
        contracts = [
            dict(exch=exchange, token=token, symbol=symbol)
            for exchange, token, symbol in rows
        ]
        csv_files.write_contract_files(
            table(spark, "contract_master", contracts), str(tmp_path / directory)
        )
        return contract_lists.refresh_contract_master(
            str(tmp_path / directory), store, exchanges
        )

    refresh(
        "monday",
        [
            ("NSE", 1, "A"),
            ("NSE", 2, None),
            ("BSE", 1, "B"),
            ("BSE", 2, None),
            ("INDICES", 1, "I"),
        ],
    )
    result = refresh("tuesday", [("NSE", 2, "MENDED"), ("BSE", 9, "IGNORED")], ["NSE"])
    assert values(result, "exch", "token", "symbol", "problem") == [
        ("BSE", 1, "B", None),
        ("BSE", 2, None, "no_symbol"),
        ("INDICES", 1, "I", None),
        ("NSE", 2, "MENDED", None),
    ]
    assert read_stored_values(store, "quarantined_contracts", "exch") == ["BSE"]
    index_file = max((tmp_path / "monday" / "exchange=INDICES").glob("*.csv"))
    assert index_file.read_text().splitlines()[0] == '"exch","token","symbol"'


def test_scrip_load_overwrites_table_and_quarantines_invalid_dates(
    spark, store, tmp_path
):
    lines = [
        "A,NSE,EQ,A,,",
        "B,NFO,FUTSTK,A,2024-03-27,0",
        "C,NFO,FUTSTK,A,2024-02-30,0",
        "D,BSE,EQ,A,,",
    ]
    (tmp_path / "scrips.csv").write_text(
        "\n".join([",".join(csv_files.SCRIP_HEADER), *lines])
    )
    for as_of, expected in ((RUN_DATE, ["A", "B"]), (date(2024, 3, 28), ["A"])):
        active_scrips = contract_lists.load_scrip_master(
            str(tmp_path / "scrips.csv"), store, as_of
        )
        assert values(active_scrips, "trading_symbol") == expected
    assert read_stored_values(store, "quarantined_scrips", "expiry_date") == [
        "2024-02-30"
    ]


def test_requests_are_routed_to_tables_by_outcome(spark, store):
    rows = [
        dict(request_id=n, name=name, expiry=date(2024, 3, 28), deviation=n)
        for n, name in enumerate("AB")
    ]
    requests = table(spark, "lookup_requests", rows)
    contract_lists.resolve_requests(
        requests, table(spark, "instruments", [instrument(5, "A")]), store
    )
    assert read_stored_values(
        store, "resolved_requests", "request_id", "instrument_token"
    ) == [(0, 5)]
    assert read_stored_values(store, "failed_requests", "request_id") == [1]
    contract_lists.list_options_around_atm(
        requests, table(spark, "contract_master", []), store
    )
    assert read_stored_values(store, "rejected_requests", "request_id") == [0]


@pytest.mark.parametrize(
    "job, source, statement",
    [
        (vendor_candles.ingest_candles, "raw_candles", bars_sql.CANDLE_INGEST),
        (
            back_office.export_order_history,
            "order_book",
            accounts_sql.ORDER_HISTORY_EXPORT,
        ),
    ],
    ids=["candles", "orders"],
)
def test_batch_loads_are_idempotent_and_order_independent(
    spark, store, medium_data, job, source, statement
):
    source_df = read_table(spark, medium_data, source)
    for batch in (1, 0, 1):
        result = job(source_df.filter(f"pmod(hash(row_id), 2) = {batch}"), store)
    assert_same_rows(result.toArrow(), run_duckdb_query(statement, medium_data))
    with pytest.raises(SchemaError, match="exchange"):
        job(source_df.drop("exchange"), store)


def test_invalid_candle_is_quarantined_once_and_does_not_overwrite_valid_row(
    spark, store
):
    base_row = dict(
        exchange="NSE",
        symbol="A",
        resolution="day",
        date_time="2024-03-22",
        open="1",
        high="1",
        low="1",
    )
    raw_candles = table(
        spark,
        "raw_candles",
        [
            {**base_row, "row_id": 1, "close": "1"},
            {**base_row, "row_id": 2, "close": "NA"},
        ],
    )
    for _ in range(2):
        assert values(vendor_candles.ingest_candles(raw_candles, store), "row_id") == [
            1
        ]
    assert read_stored_values(store, "quarantined_candles", "close", "problem") == [
        ("NA", "bad_price")
    ]


def test_account_jobs_quarantine_error_and_malformed_responses(spark, store):
    # Synthetic broker responses.
    bodies = ['[{"Netqty":"0"},{"Netqty":"-5"}]', '{"stat":"Not_ok"}', '[{"Net']
    rows = [
        dict(response_id=i, account_id="A", body=body) for i, body in enumerate(bodies)
    ]
    rows = [
        {**row, "endpoint": endpoint}
        for row in rows
        for endpoint in ("positions", "funds")
    ]
    responses = table(spark, "account_responses", rows)
    back_office.split_positions(responses, store)
    back_office.report_funds(responses, store)
    assert [
        read_stored_values(store, f"positions/state={state}", "net_qty")
        for state in ("open", "closed")
    ] == [[-5], [0]]
    for name in ("rejected_position_responses", "rejected_funds_responses"):
        assert read_stored_values(store, name, "response_id", "problem") == [
            (1, "error"),
            (2, "unreadable"),
        ]


def test_incremental_indicator_refresh_does_not_rewrite_earlier_files(spark, store):
    bars = random_bars(150)
    new_token_bars = random_bars(150, token=2)[100:]
    indicators = [ta.ema(), ta.bollinger()]

    def refresh(rows):
        return refresh_indicators(
            table(spark, "minute_bars", rows), store, indicators
        ).read()

    initial_files = set(refresh(bars[:100]).inputFiles())
    refresh(bars[100:120])
    result = refresh(bars[100:] + new_token_bars)
    assert initial_files < set(result.inputFiles())
    expected_df = with_indicators(
        table(spark, "minute_bars", bars + new_token_bars), *indicators, keep=()
    )
    assert_same_rows(
        result.toArrow(),
        expected_df.withColumn("session_date", date_of()).toArrow(),
        tolerance=0,
    )
    assert refresh([]).count() == 200
    with pytest.raises(ValueError, match="2024-01-01"):
        refresh(bars[50:])
    with pytest.raises(ValueError, match="already stored"):
        refresh(bars[120:])
    assert store.table("indicators").read().count() == 200


def test_replay_overwrites_replayed_sessions(spark, store, small_data, tmp_path):
    (tmp_path / "eager.csv").write_text("band_period,5\n\nband_multiplier,0.5\n")
    narrow_band_count = strategy_runs.replay_strategy(
        small_data, store, RUN_DATE, tmp_path / "eager.csv"
    ).count()
    orders = strategy_runs.replay_strategy(small_data, store, RUN_DATE)
    assert narrow_band_count > orders.count()
    assert_same_rows(
        orders.toArrow(), run_duckdb_query(strategy_sql.STRATEGY_REPLAY, small_data)
    )
    unmatched_trades = values(
        orders.filter("token IS NULL AND action = 'SELL'"), "symbol", "entry_ts"
    )
    assert (
        read_stored_values(store, "trades_without_contract", "symbol", "entry_ts")
        == unmatched_trades
    )

    for _ in range(2):
        queued = strategy_runs.queue_orders(store, "A", RUN_DATE)
    run_date_orders = orders.filter(date_of("entry_ts") == RUN_DATE)
    assert queued.count() == run_date_orders.count()
    assert (
        queued.filter("message IS NOT NULL").count()
        == run_date_orders.filter("qty > 0").dropna().count()
        > 0
    )

    (tmp_path / "never.csv").write_text("band_multiplier,1e12\n")
    assert (
        strategy_runs.replay_strategy(
            small_data, store, RUN_DATE, tmp_path / "never.csv"
        ).count()
        == 0
    )


def test_event_log_write_is_idempotent(spark, store, small_data):
    backtest = Backtest.prepare(Inputs(spark, small_data), RUN_DATE)
    for _ in range(2):
        events = strategy_runs.write_event_log(backtest, store)
    assert_same_rows(
        events.toArrow(), run_duckdb_query(strategy_sql.TRADE_EVENT_LOG, small_data)
    )
